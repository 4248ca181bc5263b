WITH RECURSIVE trees (user_id, root_id, depth) AS (
  SELECT user_id, user_id, 0
  FROM app_users u
  WHERE NOT EXISTS (FROM app_users r WHERE r.user_id = u.referrer_id)
  UNION ALL
  SELECT u.user_id, root_id, depth + 1 FROM trees t JOIN app_users u ON u.referrer_id = t.user_id),
sized AS (SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM trees)
SELECT user_id, root_id, depth, tree_size, root_id IS NULL AS looped
FROM app_users LEFT JOIN sized USING (user_id)
