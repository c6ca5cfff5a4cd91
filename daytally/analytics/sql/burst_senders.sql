WITH sent AS (SELECT DISTINCT user_id, reciever_id, time FROM message_actions WHERE reciever_id IS NOT NULL),
reaches AS (
    SELECT t.user_id, t.time, count(DISTINCT s.reciever_id) AS reach
    FROM sent t
    JOIN sent s ON s.user_id = t.user_id AND s.time > t.time - INTERVAL 10 MINUTE AND s.time <= t.time
    GROUP BY ALL
)
SELECT user_id, min(time) AS first_alert, max(reach) AS peak_receivers,
       first(time ORDER BY reach DESC, time) AS peak_time
FROM reaches
WHERE reach >= 20
GROUP BY user_id
