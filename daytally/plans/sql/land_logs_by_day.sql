SELECT service, event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time, max(inserted_at) AS last_inserted_at
FROM $stacked_events
GROUP BY ALL
