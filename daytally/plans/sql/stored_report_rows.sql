SELECT report, event_date, gender, os, age, metric, metric_value,
       likes, views, messages_sent, users_sent, messages_received, users_received, extracted_at
FROM (SELECT 'wide' AS report, * FROM stored_wide_report UNION ALL BY NAME SELECT 'long' AS report, * FROM stored_long_report)
