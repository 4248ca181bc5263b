WITH parsed AS (SELECT amount, CASE WHEN json_valid(extra) THEN extra END AS body FROM txns),
tagged AS (
  SELECT amount, body ->> '$.campaign' AS campaign,
         list_distinct([t ->> '$' FOR t IN json_extract(body, '$.tags[*]')
                        IF json_type(t) = 'VARCHAR']) AS tags
  FROM parsed
  WHERE json_type(body, '$.campaign') = 'VARCHAR')
SELECT campaign, tag, count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM (SELECT campaign, amount, unnest(if(len(tags) > 0, tags, [NULL])) AS tag FROM tagged)
GROUP BY ALL
