SELECT time::DATE AS event_date, user_id, gender, os, age, count(*) AS events
FROM feed_actions
WHERE time IS NOT NULL
GROUP BY ALL
