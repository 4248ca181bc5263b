WITH marked AS (SELECT *, status = 'pending' AND txn_time < '2026-03-23' AS stale FROM txns)
SELECT txn_id, merchant_id, txn_time, if(stale, 'expired', status) AS status, amount,
       (SELECT count(*) FROM marked WHERE stale) AS affected_rows
FROM marked
