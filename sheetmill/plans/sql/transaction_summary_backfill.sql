WITH mondays AS (SELECT DATE '2025-01-06' + 7 * n::INT AS run_date FROM range(65) weeks(n)),
regions AS (
  SELECT run_date, region, count(*) FILTER (txn_time >= run_date - 7) AS txn_count,
         coalesce(sum(amount) FILTER (txn_time >= run_date - 7), 0)::DECIMAL(28,2) AS amount,
         coalesce(sum(amount) FILTER (txn_time < run_date - 7), 0)::DECIMAL(28,2) AS prev_amount
  FROM txns
  LEFT JOIN branches USING (branch_id)
  JOIN mondays ON txn_time >= run_date - 14 AND txn_time < run_date
  WHERE status = 'success'
  GROUP BY run_date, region)
SELECT 'txn_overview_' || strftime(run_date, '%Y%m%d') || '.xlsx' AS file_name,
       (3 + row_number() OVER (PARTITION BY run_date ORDER BY region NULLS LAST))::INT AS sheet_row,
       nullif(region, '') AS region,  -- Empty text leaves its cell empty.
       txn_count, amount, prev_amount,
       (amount - prev_amount)::DOUBLE / nullif(prev_amount, 0)::DOUBLE AS growth_rate,
       run_date || ' 00:00:00' AS stamp
FROM regions
