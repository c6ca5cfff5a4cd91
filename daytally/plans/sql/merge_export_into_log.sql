WITH delivered AS (SELECT * EXCLUDE (line_id, status) FROM $ingest_feed_export WHERE status = 'ok'),
fresh AS (SELECT * FROM delivered EXCEPT SELECT time, user_id, action, gender, os, age, post_id FROM feed_actions),
counted AS (
    SELECT time::DATE AS event_date, count(*) FILTER (kind = 'stored') AS stored,
           count(*) FILTER (kind = 'delivered') AS lines, count(*) FILTER (kind = 'fresh') AS inserted
    FROM (
        SELECT time, 'stored' AS kind FROM feed_actions
        UNION ALL SELECT time, 'delivered' FROM delivered
        UNION ALL SELECT time, 'fresh' FROM fresh
    )
    GROUP BY ALL
)
SELECT event_date, stored AS rows_before, inserted AS rows_inserted, lines - inserted AS lines_skipped,
       stored + inserted AS rows_after
FROM counted
