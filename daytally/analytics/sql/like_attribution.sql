WITH likes AS (
    SELECT DISTINCT user_id, post_id, time AS like_time
    FROM feed_actions
    WHERE action = 'like' AND time IS NOT NULL AND user_id IS NOT NULL AND post_id IS NOT NULL
)
SELECT l.user_id, l.post_id, like_time, max(v.time) AS view_time,
       (epoch_us(like_time) - epoch_us(max(v.time))) / 1e6 AS seconds_to_like
FROM likes l
LEFT JOIN (SELECT * FROM feed_actions WHERE action = 'view') v
       ON v.user_id = l.user_id AND v.post_id = l.post_id
      AND v.time BETWEEN like_time - INTERVAL 24 HOUR AND like_time
GROUP BY l.user_id, l.post_id, like_time
