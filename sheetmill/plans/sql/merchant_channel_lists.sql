WITH used AS (
  SELECT merchant_id, lower(replace(trim(channel, ' '), 'İ', 'i' || chr(775))) AS way, count(*) AS n
  FROM txns
  WHERE trim(channel, ' ') <> ''
  GROUP BY ALL)
SELECT merchant_id, count(way)::INT AS channel_count,
       string_agg(way, ',' ORDER BY n DESC, way) AS channels
FROM merchants LEFT JOIN used USING (merchant_id)
GROUP BY ALL
