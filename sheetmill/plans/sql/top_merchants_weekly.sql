WITH weeks AS (
  SELECT date_trunc('week', txn_time)::DATE + 7 AS run_date, merchant_id, category, merchant_name,
         coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
  FROM txns JOIN merchants USING (merchant_id)
  WHERE status = 'success' AND txn_time IS NOT NULL
  GROUP BY ALL)
SELECT run_date, merchant_id, category, merchant_name,
       (rank() OVER (PARTITION BY run_date, category ORDER BY amount DESC))::INT AS place, amount,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY run_date, category), 0) AS share
FROM weeks
QUALIFY place <= 10
