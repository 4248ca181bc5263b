WITH mondays AS (SELECT DATE '2025-01-06' + 7 * n::INT AS run_date FROM range(65) weeks(n))
SELECT run_date, b.branch_id, count(txn_id) AS txn_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum, avg(amount) AS amount_mean
FROM mondays
CROSS JOIN branches b
LEFT JOIN txns t ON t.branch_id = b.branch_id AND txn_time >= run_date - 7 AND txn_time < run_date
GROUP BY ALL
