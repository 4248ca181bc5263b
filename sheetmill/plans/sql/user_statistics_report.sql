WITH active AS (
  SELECT user_id FROM logins
  WHERE succeeded AND login_at >= '2026-03-16' AND login_at < '2026-03-23'),
paying AS (
  SELECT user_id FROM txns
  WHERE txn_type = 'pay' AND status = 'success'
    AND txn_time >= '2026-03-16' AND txn_time < '2026-03-23'),
regions AS (
  SELECT region, count(*) AS total_users,
         count(*) FILTER (registered_at >= '2026-03-16') AS new_users,
         count(*) FILTER (user_id IN (FROM active)) AS active_users,
         count(*) FILTER (user_id IN (FROM paying)) AS paying_users
  FROM app_users LEFT JOIN branches USING (branch_id)
  WHERE registered_at < '2026-03-23'
  GROUP BY region)
SELECT (3 + row_number() OVER (ORDER BY region NULLS LAST))::INT AS sheet_row, *,
       new_users / nullif(total_users - new_users, 0) AS growth_rate
FROM regions
