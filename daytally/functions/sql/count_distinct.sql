SELECT time::DATE AS event_date, count(DISTINCT user_id) AS senders, count(DISTINCT reciever_id) AS receivers
FROM message_actions
GROUP BY ALL
