SELECT time::DATE AS event_date, count(*) AS messages,
       count(*) FILTER (reciever_id IS NOT NULL) AS with_receiver,
       count(*) FILTER (user_id IS NOT NULL) AS with_sender
FROM message_actions
GROUP BY ALL
