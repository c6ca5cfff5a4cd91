WITH weekly AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, gender, age,
           sum(COLUMNS(* EXCLUDE (event_date, gender, os, age)))::BIGINT
    FROM $segment_totals
    GROUP BY ALL
)
SELECT w.*, w.views - p.views AS views_change, w.messages_sent - p.messages_sent AS sent_change
FROM weekly w
LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.gender = w.gender AND p.age = w.age
