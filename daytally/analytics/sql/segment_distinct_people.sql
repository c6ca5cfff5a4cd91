SELECT event_date, metric, metric_value,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (action = 'like') AS likers,
       count(DISTINCT user_id) FILTER (receiver_id IS NOT NULL) AS senders,
       count(DISTINCT receiver_id) AS people_reached
FROM $sliced_events
GROUP BY ALL
