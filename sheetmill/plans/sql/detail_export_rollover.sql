WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY txn_time NULLS LAST, txn_id) - 1 AS n FROM txns)
SELECT txn_id, 'detail_' || (1 + n // 10000) || '.xlsx' AS file_name,
       (2 + n % 10000)::INT AS sheet_row, date_trunc('second', txn_time) AS txn_time, amount,
       is_promo, nullif(left(remark, 32767), '') AS remark
FROM numbered
