SELECT txn_id, login_at, device
FROM txns t
LEFT JOIN (FROM logins WHERE succeeded) l
  ON l.user_id = t.user_id AND login_at BETWEEN txn_time - INTERVAL 24 HOUR AND txn_time
WHERE txn_type = 'pay'
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY login_at DESC, device NULLS LAST) = 1
