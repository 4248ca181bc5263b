WITH read AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(trim(amount, ' '),
                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(amount AS DOUBLE) * 100)
              THEN round_even(try_cast(amount AS DOUBLE) * 100, 0) / 100 + 0.0
         END AS number
  FROM ledger_lines)
SELECT line_id, number AS amount FROM read
