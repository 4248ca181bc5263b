SELECT m.merchant_id, merchant_name,
       coalesce(sum(amount) FILTER (txn_time >= '2026-03-13'), 0)::DECIMAL(28,2) AS week_amount,
       coalesce(sum(amount) FILTER (txn_time >= '2026-03-01'), 0)::DECIMAL(28,2) AS month_amount,
       coalesce(sum(amount) FILTER (txn_time >= '2026-01-01'), 0)::DECIMAL(28,2) AS year_amount,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM merchants m
LEFT JOIN txns t ON t.merchant_id = m.merchant_id AND status = 'success' AND txn_time < '2026-03-20'
GROUP BY ALL
