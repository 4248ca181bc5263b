WITH read AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(booked_on, ' '),
                   '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN try_strptime(trim(booked_on, ' ')[:10], '%Y-%m-%d')
              WHEN regexp_full_match(trim(booked_on, ' '),
                   '\d{8}|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}')
              THEN try_strptime(trim(booked_on, ' '), ['%Y%m%d', '%m/%d/%Y', '%Y/%m/%d'])
         END AS parsed,
         CASE WHEN year(parsed) >= 1 THEN strftime(parsed, '%Y-%m-%d') END AS day,
         CASE WHEN regexp_full_match(trim(units, ' '), '[+-]?[0-9]+')
              THEN try_cast(units AS BIGINT)
              WHEN regexp_full_match(trim(units, ' '),
                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trunc(try_cast(units AS DOUBLE)) AS BIGINT)
         END AS whole,
         CASE WHEN regexp_full_match(trim(amount, ' '),
                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(amount AS DOUBLE) * 100)
              THEN round_even(try_cast(amount AS DOUBLE) * 100, 0) / 100 + 0.0
         END AS number
  FROM ledger_lines),
verdicts AS (
  SELECT branch_id, 'booked_on' AS column_name, booked_on AS raw, day IS NULL AS lost FROM read
  UNION ALL SELECT branch_id, 'units', units, whole IS NULL FROM read
  UNION ALL SELECT branch_id, 'amount', amount, number IS NULL FROM read)
SELECT branch_id, column_name, count(*) AS line_count,
       count(*) FILTER (coalesce(trim(raw, ' '), '') = '') AS missing_count,
       count(*) FILTER (lost AND trim(raw, ' ') <> '') AS bad_count,
       min(raw) FILTER (lost AND trim(raw, ' ') <> '') AS bad_example
FROM verdicts
GROUP BY ALL
