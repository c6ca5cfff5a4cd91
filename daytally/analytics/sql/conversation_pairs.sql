WITH paired AS (
    SELECT *, least(user_id, receiver_id) AS user_low, greatest(user_id, receiver_id) AS user_high,
           time = min(time) OVER (PARTITION BY user_low, user_high) AS opens
    FROM $timed_exchanges
)
SELECT user_low, user_high,
       count(*) FILTER (user_id = user_low) AS low_to_high, count(*) FILTER (user_id = user_high) AS high_to_low,
       count(DISTINCT user_id) = 2 AS mutual, count(DISTINCT time::DATE) AS active_days,
       min(time) AS first_time, max(time) AS last_time,
       if(count(DISTINCT user_id) FILTER (opens) = 1, min(user_id) FILTER (opens), NULL) AS opened_by
FROM paired
GROUP BY user_low, user_high
