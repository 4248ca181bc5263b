SELECT user_id, lower(replace(user_name, 'İ', 'i' || chr(775))) AS user_name,
       lower(replace(email, 'İ', 'i' || chr(775))) AS email, lower(tier) AS tier,
       verified::VARCHAR AS verified
FROM app_users
