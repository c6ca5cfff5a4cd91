SELECT time::DATE AS event_date, count(*) AS events,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
FROM feed_actions
GROUP BY ALL
