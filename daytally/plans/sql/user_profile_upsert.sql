SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
       last(gender ORDER BY time, gender) FILTER (gender IS NOT NULL) AS gender,
       last(os ORDER BY time, os) FILTER (os IS NOT NULL) AS os,
       last(age ORDER BY time, age) FILTER (age IS NOT NULL) AS age,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views,
       count(receiver_id) AS messages_sent
FROM $user_events
GROUP BY user_id
