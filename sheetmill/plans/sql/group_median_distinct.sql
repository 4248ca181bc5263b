WITH present AS (
  SELECT *, CASE WHEN NOT isnan(price_factor) THEN price_factor END AS factor FROM txns)
SELECT merchant_id, median(amount::DOUBLE) AS amount_median,
       median(factor) AS price_factor_quantile, count(DISTINCT user_id) AS user_id_nunique,
       count(DISTINCT channel) AS channel_nunique
FROM present
WHERE merchant_id IS NOT NULL
GROUP BY ALL
