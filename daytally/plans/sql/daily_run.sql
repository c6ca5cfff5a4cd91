SELECT * FROM $both_reports WHERE event_date = DATE '2024-01-15'
