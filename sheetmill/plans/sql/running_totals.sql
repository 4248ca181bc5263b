WITH days AS (
  SELECT merchant_id, txn_time::DATE AS day, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
  FROM txns
  WHERE status = 'success' AND merchant_id IS NOT NULL AND txn_time IS NOT NULL
  GROUP BY ALL)
SELECT *, (sum(amount) OVER this_year)::DECIMAL(28,2) AS year_to_date,
       (sum(amount) OVER last_week)::DOUBLE / 7 AS week_average
FROM days
WINDOW this_year AS (PARTITION BY merchant_id, year(day) ORDER BY day),
       last_week AS (PARTITION BY merchant_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
