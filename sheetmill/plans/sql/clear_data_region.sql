WITH marked AS (
  SELECT *, sheet = '一览表' AND row_no >= 4 AND col_no BETWEEN 5 AND 7 AS cleared FROM form_cells)
SELECT merchant_id, sheet, row_no, col_no, if(cleared, 'blank', kind) AS kind,
       if(cleared, NULL, cell_value) AS cell_value, number_format, style_no
FROM marked
