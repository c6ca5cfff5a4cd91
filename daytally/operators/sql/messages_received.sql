SELECT time::DATE AS event_date, reciever_id AS receiver_id,
       count(user_id) AS messages_received, count(DISTINCT user_id) AS users_received
FROM message_actions
WHERE time IS NOT NULL
GROUP BY ALL
