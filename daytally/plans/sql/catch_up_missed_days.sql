SELECT *
FROM $long_report
WHERE event_date >= DATE '2024-01-01'
  AND event_date + 1 NOT IN (SELECT run_date FROM report_runs WHERE state = 'success')
