SELECT time::DATE AS event_date, user_id, gender, os, age,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
FROM feed_actions
WHERE time IS NOT NULL
GROUP BY ALL
