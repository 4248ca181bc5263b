WITH mondays AS (SELECT DATE '2025-01-06' + 7 * n::INT AS run_date FROM range(65) weeks(n)),
payers AS (
  SELECT user_id, list(DISTINCT date_trunc('week', txn_time)::DATE + 7) AS weeks
  FROM txns
  WHERE txn_type = 'pay' AND status = 'success' AND user_id IS NOT NULL AND txn_time IS NOT NULL
  GROUP BY ALL),
marked AS (
  SELECT run_date, run_date IN weeks AS pays, (run_date - 7) IN weeks AS paid,
         list_min(weeks) < run_date AS known
  FROM mondays LEFT JOIN payers ON true)
SELECT run_date, count(*) FILTER (pays) AS paying_users,
       count(*) FILTER (pays AND NOT known) AS new_users,
       count(*) FILTER (pays AND paid) AS kept_users,
       count(*) FILTER (pays AND known AND NOT paid) AS returning_users,
       count(*) FILTER (paid AND NOT pays) AS lost_users
FROM marked
GROUP BY ALL
