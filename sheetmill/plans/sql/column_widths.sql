WITH cells AS (
  SELECT branch_id, unnest([1, 2, 3, 4, 5, 6]) AS col_no,
         unnest(['booked_on', 'payer', 'account_code', 'units', 'amount', 'note']) AS column_name,
         unnest([booked_on, payer, account_code, units, amount, note]) AS content
  FROM ledger_lines)
SELECT branch_id, col_no, column_name,
       greatest(length(column_name), coalesce(max(length(content)), 0))::INT AS longest,
       least(longest + 2, 50) AS width
FROM cells
GROUP BY 1, 2, 3
