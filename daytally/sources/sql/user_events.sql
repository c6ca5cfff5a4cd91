SELECT * FROM $stacked_events WHERE time IS NOT NULL AND user_id IS NOT NULL
