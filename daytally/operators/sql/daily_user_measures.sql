WITH acted AS (
    SELECT event_date, user_id,
           count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views,
           count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
           count(*) FILTER (service = 'feed') AS feed_rows, count(*) FILTER (service = 'message') AS message_rows
    FROM $user_events
    GROUP BY ALL
),
received AS (SELECT * RENAME (receiver_id AS user_id) FROM $messages_received WHERE receiver_id IS NOT NULL)
SELECT event_date, user_id, coalesce(sum(COLUMNS(* EXCLUDE (event_date, user_id))), 0)::BIGINT
FROM (SELECT * FROM acted UNION ALL BY NAME SELECT * FROM received)
GROUP BY ALL
