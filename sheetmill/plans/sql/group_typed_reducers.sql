WITH own AS (
    SELECT merchant_id, channel, user_id, CAST(txn_time AS DATE) AS day,
           epoch_us(txn_time)
               - lag(epoch_us(txn_time)) OVER (PARTITION BY merchant_id ORDER BY txn_time) AS pause
    FROM txns
    WHERE merchant_id IS NOT NULL
), counted AS (
    SELECT *, count(channel) OVER (PARTITION BY merchant_id, channel) AS channel_uses,
           count(user_id) OVER (PARTITION BY merchant_id, user_id) AS user_uses,
           count(day) OVER (PARTITION BY merchant_id, day) AS day_uses
    FROM own
)
SELECT merchant_id,
       first(channel ORDER BY channel_uses DESC, channel) AS usual_channel,
       first(user_id ORDER BY user_uses DESC, user_id) AS usual_user_id,
       first(day ORDER BY day_uses DESC, day) AS busiest_day,
       max(pause) // 1000000 AS longest_pause
FROM counted
GROUP BY merchant_id
