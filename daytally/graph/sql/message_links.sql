SELECT user_id AS src, reciever_id AS dst, count(*) AS weight
FROM message_actions
WHERE user_id <> reciever_id
GROUP BY ALL
