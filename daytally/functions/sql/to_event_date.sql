SELECT service, event_date, count(*) AS events, min(time) AS first_time, max(time) AS last_time
FROM $stacked_events
GROUP BY ALL
