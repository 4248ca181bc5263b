SELECT *, (SELECT count(*) FROM logins WHERE login_at < '2025-03-23') AS affected_rows
FROM logins
WHERE login_at >= '2025-03-23'
