WITH lines AS (
  SELECT *, (3 + row_number() OVER (PARTITION BY merchant_id ORDER BY txn_id))::INT AS row_no
  FROM txns
  WHERE merchant_id IS NOT NULL),
cells AS (
  SELECT merchant_id, row_no, unnest([5, 6, 7, 8, 9]) AS col_no,
         unnest(['number', 'timestamp', 'string', 'number', 'boolean']) AS typed,
         unnest([txn_id::VARCHAR, strftime(txn_time, '%Y-%m-%d %H:%M:%S'), channel,
                 amount::VARCHAR, is_promo::VARCHAR]) AS cell_value
  FROM lines)
SELECT merchant_id, row_no, col_no, chr(64 + col_no) || row_no AS cell_ref,
       if(cell_value IS NULL, 'blank', typed) AS kind, cell_value
FROM cells
