WITH fetched AS (
  SELECT list_filter(entries, lambda e: e.name = 'city')[-1].value AS city,
         list_filter(entries, lambda e: e.name = 'category')[-1].value AS category,
         list_filter(entries, lambda e: e.name = 'units')[-1].value AS units,
         list_filter(entries, lambda e: e.name = 'amount')[-1].value AS amount
  FROM fetched_records),
read AS (
  SELECT upper(replace(city, 'ß', 'SS')) AS city,
         lower(replace(category, 'İ', 'i' || chr(775))) AS category,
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
  FROM fetched)
SELECT (1 + row_number() OVER (ORDER BY city, category))::INT AS sheet_row, city, category,
       coalesce(sum(whole), 0)::BIGINT AS units_sum, coalesce(sum(number), 0) AS amount_sum,
       count(number) AS amount_count, avg(number) AS amount_mean
FROM read
WHERE city IS NOT NULL AND category IS NOT NULL
GROUP BY city, category
