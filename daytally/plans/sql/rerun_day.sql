SELECT * FROM $wide_report WHERE event_date = DATE '2024-01-15'
UNION ALL
SELECT * FROM $same_day_wide_report WHERE event_date <> DATE '2024-01-15'
