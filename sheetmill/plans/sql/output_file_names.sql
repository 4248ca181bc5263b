WITH named AS (
  SELECT file_name,
         regexp_replace(file_name[:-6], '[0-9]{8}', '', 'g') || '_20260323.xlsx' AS output_name
  FROM archived_workbooks
  WHERE ends_with(file_name, '.xlsx') AND NOT contains(file_name, '/'))
SELECT *, count(*) OVER (PARTITION BY output_name) AS sharing_count FROM named
