WITH read AS (
  SELECT txn_id,
         CASE WHEN regexp_full_match(trim(amount, ' '),
                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(amount AS DOUBLE) * 100)
              THEN round_even(try_cast(amount AS DOUBLE) * 100, 0) / 100 + 0.0
         END AS number
  FROM ledger_lines
  WHERE txn_id IS NOT NULL),
booked AS (
  SELECT txn_id, count(*) AS lines,
         sum(CASE WHEN abs(number) < 1e13 THEN round(number * 100)::DECIMAL(18,0) END) * 0.01 AS sum
  FROM read
  GROUP BY txn_id)
SELECT coalesce(t.txn_id, b.txn_id) AS txn_id, coalesce(lines, 0) AS line_count,
       sum::DECIMAL(28,2) AS ledger_amount, t.amount AS txn_amount,
       CASE WHEN b.txn_id IS NULL THEN 'txn_only' WHEN t.txn_id IS NULL THEN 'ledger_only'
            WHEN sum = t.amount THEN 'equal' ELSE 'differs' END AS outcome
FROM txns t FULL JOIN booked b ON t.txn_id = b.txn_id
