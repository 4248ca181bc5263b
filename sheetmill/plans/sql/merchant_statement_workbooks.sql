WITH weeks AS (
  SELECT merchant_id, (date_trunc('week', txn_time)::DATE + 7)::VARCHAR AS week,
         count(*) AS txn_count, coalesce(sum(amount), 0)::DOUBLE AS amount
  FROM txns
  WHERE merchant_id IS NOT NULL AND txn_time < '2026-03-30'
  GROUP BY ALL)
SELECT 'statement_' || merchant_id || '_20260330.xlsx' AS file_name,
       (3 + row_number() OVER (PARTITION BY merchant_id ORDER BY week))::INT AS sheet_row,
       week, txn_count, amount, '2026-03-30 00:00:00' AS stamp
FROM weeks
