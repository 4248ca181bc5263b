WITH present AS (
  SELECT *, CASE WHEN NOT isnan(price_factor) THEN price_factor END AS factor FROM txns)
SELECT merchant_id, channel, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_sum,
       count(amount) AS amount_count, avg(amount) AS amount_mean, count(*) AS amount_size,
       coalesce(sum(units), 0)::BIGINT AS units_sum, coalesce(sum(factor), 0) AS price_factor_sum,
       count(factor) AS price_factor_count, avg(factor) AS price_factor_mean
FROM present
WHERE merchant_id IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL
