WITH deviations AS (
  SELECT merchant_id, amount, amount::DOUBLE - avg(amount) OVER (PARTITION BY merchant_id) AS d
  FROM txns
  WHERE merchant_id IS NOT NULL)
SELECT merchant_id, min(amount) AS amount_min, max(amount) AS amount_max,
       var_samp(amount) AS amount_var, stddev_samp(amount) AS amount_std,
       stddev_samp(amount) / sqrt(count(d)) AS amount_sem,
       CASE WHEN count(d) < 3 THEN NULL
            WHEN min(amount) = max(amount) THEN 0
            ELSE avg(d ^ 3) / avg(d ^ 2) ^ 1.5 * sqrt(count(d) * (count(d) - 1)) / (count(d) - 2)
       END AS amount_skew
FROM deviations
GROUP BY merchant_id
