SELECT time::DATE AS event_date, action, count(*) AS events, count(DISTINCT user_id) AS users
FROM feed_actions
WHERE time IS NOT NULL
GROUP BY ALL
