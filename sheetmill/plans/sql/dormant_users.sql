WITH activity AS (
  SELECT user_id, login_at AS seen FROM logins WHERE succeeded
  UNION ALL
  SELECT user_id, txn_time FROM txns)
SELECT u.user_id, branch_id, max(seen) AS last_seen
FROM app_users u LEFT JOIN activity a ON a.user_id = u.user_id AND seen < '2026-03-23'
WHERE registered_at < '2025-12-22'
GROUP BY ALL
HAVING count(*) FILTER (seen >= '2025-12-22') = 0
