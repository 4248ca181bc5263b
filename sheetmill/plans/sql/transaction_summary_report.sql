WITH regions AS (
  SELECT region, count(*) FILTER (txn_time >= '2026-03-16') AS txn_count,
         coalesce(sum(amount) FILTER (txn_time >= '2026-03-16'), 0)::DECIMAL(28,2) AS amount,
         coalesce(sum(amount) FILTER (txn_time < '2026-03-16'), 0)::DECIMAL(28,2) AS prev_amount
  FROM txns LEFT JOIN branches USING (branch_id)
  WHERE status = 'success' AND txn_time >= '2026-03-09' AND txn_time < '2026-03-23'
  GROUP BY region)
SELECT (3 + row_number() OVER (ORDER BY region NULLS LAST))::INT AS sheet_row, *,
       (amount - prev_amount)::DOUBLE / nullif(prev_amount, 0)::DOUBLE AS growth_rate
FROM regions
