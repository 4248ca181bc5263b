WITH mondays AS (SELECT DATE '2025-01-06' + 7 * n::INT AS run_date FROM range(65) weeks(n)),
templates AS (
  SELECT file_name, file_name[:-6] AS stem
  FROM report_templates
  WHERE ends_with(file_name, '.xlsx') AND NOT contains(file_name, '/')),
routed AS (
  SELECT merchant_id,
         EXISTS (FROM templates
                 WHERE contains(file_name, report_name) OR contains(report_name, stem)) AS matched
  FROM merchants),
reports AS (
  SELECT run_date, r.merchant_id, matched, count(txn_id) AS n
  FROM mondays
  CROSS JOIN routed r
  LEFT JOIN txns t
    ON t.merchant_id = r.merchant_id AND date_trunc('week', txn_time)::DATE + 7 = run_date
  GROUP BY ALL)
SELECT run_date,
       CASE WHEN n = 0 THEN 'empty' WHEN matched THEN 'written' ELSE 'no_template' END AS status,
       count(*) AS report_count, sum(n)::BIGINT AS row_count
FROM reports
GROUP BY ALL
