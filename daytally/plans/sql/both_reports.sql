SELECT report, event_date, gender, os, age, metric, metric_value,
       likes, views, messages_sent, users_sent, messages_received, users_received
FROM (SELECT 'wide' AS report, * FROM $wide_report UNION ALL BY NAME SELECT 'long' AS report, * FROM $long_report)
