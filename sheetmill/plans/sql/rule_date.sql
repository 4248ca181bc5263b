WITH read AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(booked_on, ' '),
                   '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN try_strptime(trim(booked_on, ' ')[:10], '%Y-%m-%d')
              WHEN regexp_full_match(trim(booked_on, ' '),
                   '\d{8}|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}')
              THEN try_strptime(trim(booked_on, ' '), ['%Y%m%d', '%m/%d/%Y', '%Y/%m/%d'])
         END AS parsed,
         CASE WHEN year(parsed) >= 1 THEN strftime(parsed, '%Y-%m-%d') END AS day
  FROM ledger_lines)
SELECT line_id, day AS booked_date,
       CASE WHEN coalesce(trim(booked_on, ' '), '') = '' THEN 'missing'
            WHEN day IS NULL THEN 'bad' ELSE 'ok' END AS outcome
FROM read
