WITH weeks AS (
  SELECT merchant_id, date_trunc('week', txn_time)::DATE + 7 AS run_date,
         coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
  FROM txns
  WHERE status = 'success' AND merchant_id IS NOT NULL AND txn_time IS NOT NULL
  GROUP BY ALL)
SELECT w.*, coalesce(p.amount, 0)::DECIMAL(28,2) AS prev_amount,
       coalesce(y.amount, 0)::DECIMAL(28,2) AS year_ago_amount,
       (w.amount - p.amount)::DOUBLE / nullif(p.amount, 0)::DOUBLE AS week_growth,
       (w.amount - y.amount)::DOUBLE / nullif(y.amount, 0)::DOUBLE AS year_growth
FROM weeks w
LEFT JOIN weeks p ON p.merchant_id = w.merchant_id AND p.run_date = w.run_date - 7
LEFT JOIN weeks y ON y.merchant_id = w.merchant_id AND y.run_date = w.run_date - 364
