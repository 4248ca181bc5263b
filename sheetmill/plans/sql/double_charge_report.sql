WITH paired AS (
  SELECT *, lag(txn_id) OVER same AS prev_txn_id,
         epoch_us(txn_time) - epoch_us(lag(txn_time) OVER same) AS gap
  FROM txns
  WHERE txn_type = 'pay' AND status = 'success' AND user_id IS NOT NULL
    AND merchant_id IS NOT NULL AND amount IS NOT NULL AND txn_time IS NOT NULL
  WINDOW same AS (PARTITION BY user_id, merchant_id, amount ORDER BY txn_time, txn_id))
SELECT txn_id, prev_txn_id, user_id, merchant_id, amount, (gap // 1000000)::INT AS gap_seconds
FROM paired
WHERE gap <= 60000000
