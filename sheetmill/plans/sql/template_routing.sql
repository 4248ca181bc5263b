WITH templates AS (
  SELECT file_name, file_name[:-6] AS stem
  FROM report_templates
  WHERE ends_with(file_name, '.xlsx') AND NOT contains(file_name, '/'))
SELECT merchant_id, report_name,
       first(file_name ORDER BY stem <> report_name, file_name) AS template,
       count(file_name)::INT AS match_count
FROM merchants
LEFT JOIN templates ON contains(file_name, report_name) OR contains(report_name, stem)
GROUP BY merchant_id, report_name
