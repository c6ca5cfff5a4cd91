WITH waits AS (
    SELECT m.message_id, m.time::DATE AS event_date, m.receiver_id,
           min(epoch_us(a.time) - epoch_us(m.time)) / 1e6 AS wait
    FROM $timed_exchanges m
    LEFT JOIN $timed_exchanges a
           ON a.user_id = m.receiver_id AND a.receiver_id = m.user_id
          AND a.time > m.time AND a.time <= m.time + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT event_date, receiver_id, count(*) AS received, count(wait) AS answered, median(wait) AS median_wait_seconds
FROM waits
GROUP BY ALL
