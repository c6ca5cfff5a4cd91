SELECT * FROM $long_report WHERE event_date IN (DATE '2024-01-14', DATE '2024-01-15')
UNION ALL
SELECT * FROM $long_report WHERE event_date = DATE '2024-01-15'
