WITH verdicts AS (
  SELECT txn_id,
         txn_time IS NULL AS no_time,
         amount IS NULL AS no_amount,
         posted_at < txn_time AS posted_early,
         NOT EXISTS (FROM merchants m WHERE m.merchant_id = t.merchant_id) AS bad_merchant,
         NOT EXISTS (FROM branches b WHERE b.branch_id = t.branch_id) AS bad_branch,
         user_id IS NOT NULL
           AND NOT EXISTS (FROM app_users u WHERE u.user_id = t.user_id) AS bad_user
  FROM txns t)
SELECT 'no_time' AS rule, count(*) AS checked_rows, count(*) FILTER (no_time) AS bad_rows,
       min(txn_id) FILTER (no_time) AS first_txn_id
FROM verdicts
UNION ALL
SELECT 'no_amount', count(*), count(*) FILTER (no_amount), min(txn_id) FILTER (no_amount)
FROM verdicts
UNION ALL
SELECT 'posted_early', count(*), count(*) FILTER (posted_early), min(txn_id) FILTER (posted_early)
FROM verdicts
UNION ALL
SELECT 'bad_merchant', count(*), count(*) FILTER (bad_merchant), min(txn_id) FILTER (bad_merchant)
FROM verdicts
UNION ALL
SELECT 'bad_branch', count(*), count(*) FILTER (bad_branch), min(txn_id) FILTER (bad_branch)
FROM verdicts
UNION ALL
SELECT 'bad_user', count(*), count(*) FILTER (bad_user), min(txn_id) FILTER (bad_user)
FROM verdicts
