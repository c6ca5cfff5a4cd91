WITH posts AS (
    SELECT time::DATE AS event_date, post_id,
           count(DISTINCT user_id) FILTER (action = 'like') AS likers,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
           count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
    FROM feed_actions
    WHERE time IS NOT NULL AND post_id IS NOT NULL AND action IN ('like', 'view')
    GROUP BY ALL
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY likers DESC, viewers DESC, post_id)::INTEGER AS place,
       post_id, likers, viewers, likes, views
FROM posts
QUALIFY place <= 20
