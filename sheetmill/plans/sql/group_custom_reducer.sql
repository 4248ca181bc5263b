WITH ranked AS (
  SELECT merchant_id, amount, count(amount) OVER (PARTITION BY merchant_id) AS n,
         row_number() OVER (PARTITION BY merchant_id ORDER BY amount NULLS LAST) AS place
  FROM txns
  WHERE merchant_id IS NOT NULL)
SELECT merchant_id, count(amount) AS amount_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum,
       avg(amount) FILTER (place > n // 10 AND place <= n - n // 10) AS amount_trimmed_mean
FROM ranked
GROUP BY ALL
