SELECT ['detail', 'region', NULL, 'total'][1 + grouping(region, category)] AS level, region,
       category, count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM txns t
LEFT JOIN branches b ON b.branch_id = t.branch_id
LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
WHERE status = 'success'
GROUP BY ROLLUP (region, category)
