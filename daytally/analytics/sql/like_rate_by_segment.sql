WITH per_user AS (
    SELECT event_date, metric, metric_value, user_id,
           count(*) FILTER (action = 'like') AS liked, count(*) FILTER (action = 'view') AS viewed
    FROM $sliced_events
    WHERE action IN ('like', 'view')
    GROUP BY ALL
)
SELECT event_date, metric, metric_value, sum(liked)::BIGINT AS likes, sum(viewed)::BIGINT AS views,
       sum(liked) / nullif(sum(viewed), 0) AS like_rate,
       avg(liked / viewed) FILTER (viewed > 0) AS mean_user_rate
FROM per_user
GROUP BY ALL
