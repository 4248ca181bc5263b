SELECT branch_id, count(amount) AS amount_count,
       list_reduce(list(coalesce(abs(amount) * 100, 0)::BIGINT), lambda a, b: gcd(a, b))
         AS amount_step_cents
FROM txns
WHERE branch_id IS NOT NULL
GROUP BY branch_id
