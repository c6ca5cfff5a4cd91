SELECT inserted_at::DATE AS run_date, inserted_at::DATE - 1 AS report_day,
       count(*) FILTER (event_date = inserted_at::DATE - 1) AS stragglers
FROM $stacked_events
GROUP BY ALL
