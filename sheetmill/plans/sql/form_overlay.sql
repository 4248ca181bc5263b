WITH weeks AS (
  SELECT merchant_id, date_trunc('week', txn_time)::DATE + 7 AS week, count(*) AS n,
         sum(amount) AS amount
  FROM txns
  WHERE txn_time IS NOT NULL AND merchant_id IN (SELECT merchant_id FROM form_cells)
  GROUP BY ALL),
lines AS (
  SELECT *, 3 + row_number() OVER (PARTITION BY merchant_id ORDER BY week) AS row_no FROM weeks),
targets AS (
  SELECT merchant_id, first(sheet ORDER BY sheet <> '一览表', sheet) AS target
  FROM form_cells
  WHERE merchant_id IN (SELECT merchant_id FROM weeks)
  GROUP BY ALL),
forms AS (
  SELECT f.* REPLACE (if(sheet = target, '一览表', sheet) AS sheet)
  FROM form_cells f JOIN targets USING (merchant_id)),
layers AS (
  SELECT *, 0 AS layer FROM forms
  UNION ALL
  SELECT merchant_id, '一览表', 1, 2, 'string', '2026-03-30 00:00:00', NULL, NULL, 1 FROM targets
  UNION ALL
  SELECT merchant_id, sheet, row_no, col_no, 'blank', NULL, NULL, NULL, 2
  FROM forms
  WHERE sheet = '一览表' AND row_no >= 4 AND col_no BETWEEN 5 AND 7
  UNION ALL
  SELECT merchant_id, '一览表', row_no, 5, 'string', week::VARCHAR, NULL, NULL, 3 FROM lines
  UNION ALL
  SELECT merchant_id, '一览表', row_no, 6, 'number', n::VARCHAR, '#,##0', NULL, 3 FROM lines
  UNION ALL
  SELECT merchant_id, '一览表', row_no, 7, if(amount IS NULL, 'blank', 'number'), amount::VARCHAR,
         if(amount IS NULL, NULL, '#,##0.00'), NULL, 3
  FROM lines)
SELECT merchant_id, sheet, row_no::INT AS row_no, col_no, last(kind ORDER BY layer) AS kind,
       last(cell_value ORDER BY layer) AS cell_value,
       last(number_format ORDER BY layer) FILTER (number_format IS NOT NULL) AS number_format,
       max(style_no) AS style_no
FROM layers
GROUP BY 1, 2, 3, 4
