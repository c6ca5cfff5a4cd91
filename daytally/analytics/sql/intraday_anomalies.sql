WITH counted AS (
    SELECT service, time_bucket(INTERVAL 15 MINUTE, time) AS slot_start, count(*) AS events
    FROM $stacked_events
    WHERE time IS NOT NULL
    GROUP BY ALL
),
slots AS (
    SELECT service, day + INTERVAL 15 MINUTE * unnest(range(96)) AS slot_start
    FROM (SELECT DISTINCT service, slot_start::DATE AS day FROM counted)
),
grid AS (
    SELECT service, slot_start, coalesce(events, 0) AS events FROM slots LEFT JOIN counted USING (service, slot_start)
),
judged AS (
    SELECT g.service, g.slot_start, g.events, median(h.events)::BIGINT AS baseline, mad(h.events)::BIGINT AS spread
    FROM grid g
    JOIN grid h ON h.service = g.service AND h.slot_start::TIME = g.slot_start::TIME
               AND g.slot_start::DATE - h.slot_start::DATE BETWEEN 1 AND 7
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT *,
       CASE WHEN events - baseline > 5 * greatest(spread, 1) THEN 'high'
            WHEN baseline - events > 5 * greatest(spread, 1) THEN 'low' ELSE 'normal' END AS verdict
FROM judged
