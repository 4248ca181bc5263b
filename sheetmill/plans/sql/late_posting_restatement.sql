WITH marked AS (
  SELECT *, date_trunc('week', txn_time)::DATE + 7 AS run_date,
         posted_at < run_date + INTERVAL 9 HOUR AS reported
  FROM txns
  WHERE txn_time IS NOT NULL)
SELECT run_date, branch_id, count(*) FILTER (reported) AS reported_count,
       count(*) FILTER (NOT reported) AS late_count,
       coalesce(sum(amount) FILTER (reported), 0)::DECIMAL(28,2) AS reported_amount,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS final_amount, max(posted_at) AS complete_at,
       bool_or(NOT reported) AS needs_rerun
FROM marked
GROUP BY ALL
