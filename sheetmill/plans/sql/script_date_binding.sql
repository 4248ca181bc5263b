WITH scripts AS (
  SELECT *, contains(sql_text, ':run_date') AS has_parameter,
         regexp_extract_all(sql_text, '''\d{4}-\d\d-\d\d''') AS literals
  FROM report_scripts
  WHERE ends_with(file_name, '.sql') AND NOT contains(file_name, '/'))
SELECT file_name,
       CASE WHEN has_parameter THEN sql_text
            ELSE regexp_replace(sql_text, '''\d{4}-\d\d-\d\d''', '''2026-03-23''', 'g')
       END AS bound_sql,
       if(has_parameter, 0, len(literals))::INT AS replaced_count,
       NOT has_parameter AND list_unique(literals) > 1 AS collapsed
FROM scripts
