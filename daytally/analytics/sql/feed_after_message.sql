WITH around AS (
    SELECT m.message_id, m.time::DATE AS event_date,
           count(*) FILTER (v.time < m.time) AS earlier, count(*) FILTER (v.time > m.time) AS later
    FROM $timed_exchanges m
    LEFT JOIN (SELECT * FROM feed_actions WHERE action = 'view') v
           ON v.user_id = m.receiver_id
          AND v.time BETWEEN m.time - INTERVAL 15 MINUTE AND m.time + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT event_date, count(*) AS messages, sum(earlier)::BIGINT AS views_before, sum(later)::BIGINT AS views_after,
       count(*) FILTER (earlier = 0 AND later > 0) AS woke_feed
FROM around
GROUP BY ALL
