SELECT merchant_id, date_trunc('month', txn_time)::DATE AS month, count(*) AS txn_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount,
       CASE WHEN max(posted_at) < '2026-01-19' THEN 'kept'
            WHEN min(posted_at) >= '2026-01-19' THEN 'inserted' ELSE 'updated' END AS action
FROM txns
WHERE merchant_id IS NOT NULL AND txn_time IS NOT NULL
GROUP BY 1, 2
