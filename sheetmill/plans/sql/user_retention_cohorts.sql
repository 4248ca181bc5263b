WITH members AS (
  SELECT user_id, date_trunc('week', registered_at)::DATE AS cohort,
         count(*) OVER (PARTITION BY cohort) AS cohort_size
  FROM app_users
  WHERE registered_at IS NOT NULL)
SELECT cohort, ((login_at::DATE - cohort) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM members JOIN logins USING (user_id)
WHERE succeeded AND login_at >= cohort
GROUP BY 1, 2, 3
