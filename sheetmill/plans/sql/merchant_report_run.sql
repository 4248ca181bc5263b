-- SQL cannot open a workbook, so one counts as readable if its zip directory is there.
WITH templates AS (
  SELECT file_name, file_name[:-6] AS stem, contains(hex(content), '504B0506') AS readable
  FROM report_templates
  WHERE ends_with(file_name, '.xlsx') AND NOT contains(file_name, '/')),
reports AS (
  SELECT merchant_id, templates.*,
         (SELECT count(*) FROM txns t
          WHERE t.merchant_id = m.merchant_id
            AND txn_time >= '2026-03-16' AND txn_time < '2026-03-23') AS row_count
  FROM merchants m
  LEFT JOIN templates ON contains(file_name, report_name) OR contains(report_name, stem)
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY stem <> report_name, file_name) = 1)
SELECT merchant_id, file_name AS template,
       CASE WHEN row_count = 0 THEN 'empty' WHEN file_name IS NULL THEN 'no_template'
            WHEN readable THEN 'written' ELSE 'failed' END AS status,
       row_count,
       CASE WHEN status = 'written'
            THEN regexp_replace(stem, '[0-9]{8}', '', 'g') || '_' || merchant_id || '_20260323.xlsx'
       END AS output,
       output || array_to_string(
           ['/' || output[:-6] || '.part' || n || '.xlsx'
            FOR n IN range(2, (row_count - 1) // 1048573 + 2)], '') AS files
FROM reports
