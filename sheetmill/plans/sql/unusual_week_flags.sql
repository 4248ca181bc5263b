WITH weeks AS (
  SELECT b.branch_id, n, DATE '2025-01-06' + 7 * n::INT AS run_date, count(txn_id) AS txn_count
  FROM range(65) weeks(n)
  CROSS JOIN branches b
  LEFT JOIN txns t
    ON t.branch_id = b.branch_id
   AND date_trunc('week', txn_time)::DATE + 7 = DATE '2025-01-06' + 7 * n::INT
  GROUP BY ALL),
fitted AS (
  SELECT *, regr_slope(txn_count, n) OVER branch AS slope,
         regr_intercept(txn_count, n) OVER branch + slope * n AS expected_count
  FROM weeks
  WINDOW branch AS (PARTITION BY branch_id))
SELECT branch_id, run_date, txn_count, slope, expected_count,
       abs(txn_count - expected_count) - 1e-9
         > 3 * sqrt(sum((txn_count - expected_count) ^ 2) OVER branch / 63) AS unusual
FROM fitted
WINDOW branch AS (PARTITION BY branch_id)
