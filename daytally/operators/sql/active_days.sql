SELECT DISTINCT event_date, user_id FROM $user_events
