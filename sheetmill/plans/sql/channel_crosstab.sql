WITH settled AS (
  SELECT *, coalesce(lower(trim(channel, ' ')), '') AS way,
         way NOT IN ('app', 'qr', 'pos', 'web', '小程序') AS other
  FROM txns
  WHERE status = 'success' AND txn_time IS NOT NULL)
SELECT date_trunc('week', txn_time)::DATE + 7 AS run_date, branch_id,
       coalesce(sum(amount) FILTER (way = 'app'), 0)::DECIMAL(28,2) AS app_amount,
       coalesce(sum(amount) FILTER (way = 'qr'), 0)::DECIMAL(28,2) AS qr_amount,
       coalesce(sum(amount) FILTER (way = 'pos'), 0)::DECIMAL(28,2) AS pos_amount,
       coalesce(sum(amount) FILTER (way = 'web'), 0)::DECIMAL(28,2) AS web_amount,
       coalesce(sum(amount) FILTER (way = '小程序'), 0)::DECIMAL(28,2) AS mini_amount,
       coalesce(sum(amount) FILTER (other), 0)::DECIMAL(28,2) AS other_amount,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM settled
GROUP BY ALL
