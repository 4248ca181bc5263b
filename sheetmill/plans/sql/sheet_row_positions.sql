WITH numbered AS (
  SELECT txn_id, merchant_id,
         row_number() OVER (PARTITION BY merchant_id ORDER BY txn_time NULLS LAST, txn_id) - 1 AS n
  FROM txns
  WHERE merchant_id IS NOT NULL)
SELECT txn_id, merchant_id, (1 + n // 1048573)::INT AS file_no, (4 + n % 1048573)::INT AS sheet_row
FROM numbered
