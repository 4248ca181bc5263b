WITH present AS (
  SELECT *, CASE WHEN NOT isnan(price_factor) THEN price_factor END AS factor FROM txns)
SELECT merchant_id,
       first(channel ORDER BY txn_id) FILTER (channel IS NOT NULL) AS channel_first,
       last(channel ORDER BY txn_id) FILTER (channel IS NOT NULL) AS channel_last,
       first(factor ORDER BY txn_id) FILTER (factor IS NOT NULL) AS price_factor_first,
       last(factor ORDER BY txn_id) FILTER (factor IS NOT NULL) AS price_factor_last,
       first(txn_id ORDER BY amount, txn_id) FILTER (amount IS NOT NULL) AS amount_idxmin,
       first(txn_id ORDER BY amount DESC, txn_id) FILTER (amount IS NOT NULL) AS amount_idxmax
FROM present
WHERE merchant_id IS NOT NULL
GROUP BY ALL
