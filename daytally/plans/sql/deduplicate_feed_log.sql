SELECT time, user_id, action, gender, os, age, post_id, min(inserted_at) AS inserted_at, count(*) AS copies
FROM feed_actions
GROUP BY ALL
