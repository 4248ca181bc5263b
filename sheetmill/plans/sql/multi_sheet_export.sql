WITH labelled AS (
  SELECT 'branch_' || branch_id || '.xlsx' AS file_name, amount,
         unnest(['channel', 'status', 'txn_type']) AS sheet, unnest([1, 2, 3]) AS sheet_no,
         unnest([channel, status, txn_type]) AS label
  FROM txns
  WHERE branch_id IS NOT NULL)
SELECT file_name, sheet, sheet_no,
       (1 + row_number() OVER (PARTITION BY file_name, sheet ORDER BY label))::INT AS sheet_row,
       label, count(*) AS txn_count, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM labelled
WHERE label <> ''
GROUP BY file_name, sheet, sheet_no, label
