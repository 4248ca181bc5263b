WITH read AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(trim(units, ' '), '[+-]?[0-9]+')
              THEN try_cast(units AS BIGINT)
              WHEN regexp_full_match(trim(units, ' '),
                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trunc(try_cast(units AS DOUBLE)) AS BIGINT)
         END AS whole
  FROM ledger_lines)
SELECT line_id, coalesce(whole, 0) AS units FROM read
