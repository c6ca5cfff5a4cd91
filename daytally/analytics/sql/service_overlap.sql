SELECT event_date,
       CASE WHEN feed_rows > 0 AND message_rows > 0 THEN 'both' WHEN feed_rows > 0 THEN 'feed_only'
            WHEN message_rows > 0 THEN 'messenger_only' ELSE 'receive_only' END AS audience,
       count(*) AS users, sum(COLUMNS('likes|views|_sent|_received'))::BIGINT
FROM $daily_user_measures
GROUP BY ALL
