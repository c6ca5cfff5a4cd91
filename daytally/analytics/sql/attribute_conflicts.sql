SELECT event_date, user_id,
       count(DISTINCT (gender, os, age)) AS variants,
       count(DISTINCT (gender, os, age)) FILTER (service = 'feed') AS feed_variants,
       count(DISTINCT (gender, os, age)) FILTER (service = 'message') AS message_variants,
       count(DISTINCT [gender]) > 1 AS gender_differs,
       count(DISTINCT [os]) > 1 AS os_differs,
       count(DISTINCT [age]) > 1 AS age_differs
FROM $user_events
GROUP BY ALL
HAVING variants > 1
