WITH cutoffs AS (
    SELECT run_date - 1 AS event_date, max(started_at) AS cutoff FROM report_runs WHERE state = 'success' GROUP BY ALL
)
SELECT service, event_date, cutoff, count(*) AS events,
       count(*) FILTER (inserted_at::DATE > event_date) AS after_midnight,
       count(*) FILTER (cutoff IS NULL OR inserted_at >= cutoff) AS missed,
       max(epoch_us(inserted_at) - epoch_us(time)) / 1e6 AS max_delay_seconds
FROM $stacked_events
LEFT JOIN cutoffs USING (event_date)
WHERE time IS NOT NULL
GROUP BY ALL
