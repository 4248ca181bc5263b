SELECT line_id, upper(replace(payer, 'ß', 'SS')) AS payer,
       upper(replace(account_code, 'ß', 'SS')) AS account_code, branch_id::VARCHAR AS branch_id
FROM ledger_lines
