SELECT service, time, user_id, action, receiver_id, gender, os, age
FROM $stacked_events
WHERE event_date = DATE '2024-01-15'
