SELECT time::DATE AS event_date, user_id, gender, os, age,
       count(reciever_id) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
FROM message_actions
WHERE time IS NOT NULL
GROUP BY ALL
