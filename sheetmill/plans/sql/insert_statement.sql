WITH inserted AS (
  SELECT txn_id, merchant_id, txn_time, status, amount
  FROM txn_changes
  WHERE op = 'insert' AND txn_id IS NOT NULL AND txn_id NOT IN (SELECT txn_id FROM txns)
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id) = 1)
SELECT *, (SELECT count(*) FROM inserted) AS affected_rows
FROM (SELECT txn_id, merchant_id, txn_time, status, amount FROM txns UNION ALL FROM inserted)
