WITH listed AS (
    SELECT user_id AS id FROM $stacked_events WHERE user_id IS NOT NULL GROUP BY ALL HAVING max(time) < '2024-01-15'
),
events AS (
    SELECT 'feed' AS service, time, user_id, NULL AS receiver_id FROM feed_actions
    UNION ALL SELECT 'message', time, user_id, reciever_id FROM message_actions
)
SELECT service, time::DATE AS event_date, count(*) AS rows_before, count(sender.id) AS rows_deleted,
       count(receiver.id) FILTER (sender.id IS NULL) AS rows_blanked, count(*) - count(sender.id) AS rows_after,
       count(DISTINCT user_id) FILTER (sender.id IS NULL) AS users_after
FROM events LEFT JOIN listed sender ON sender.id = user_id LEFT JOIN listed receiver ON receiver.id = receiver_id
GROUP BY ALL
