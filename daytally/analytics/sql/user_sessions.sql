WITH starts AS (
    SELECT user_id, time AS session_start
    FROM (SELECT DISTINCT user_id, time FROM $user_events)
    QUALIFY coalesce(time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE, true)
)
SELECT e.user_id, session_start, max(time) AS session_end, count(*) AS events,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views,
       count(receiver_id) AS messages_sent
FROM $user_events e
ASOF JOIN starts s ON e.user_id = s.user_id AND e.time >= s.session_start
GROUP BY ALL
