WITH refunds AS (
  SELECT orig_txn_id, count(*) AS refund_count,
         coalesce(-sum(amount), 0)::DECIMAL(28,2) AS refunded, min(txn_time)::DATE AS day
  FROM txns
  WHERE txn_type = 'refund' AND status = 'success'
  GROUP BY ALL)
SELECT r.orig_txn_id, refund_count, refunded, p.amount AS paid,
       (day - p.txn_time::DATE)::INT AS days_to_refund,
       CASE WHEN p.txn_id IS NULL THEN 'no_payment' WHEN p.amount IS NULL THEN 'unknown'
            WHEN refunded > p.amount THEN 'over' WHEN refunded = p.amount THEN 'full'
            ELSE 'partial' END AS outcome
FROM refunds r LEFT JOIN txns p ON p.txn_id = r.orig_txn_id AND p.txn_type = 'pay'
