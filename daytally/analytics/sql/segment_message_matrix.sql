WITH shown AS (SELECT user_id, time, max(age) AS age FROM $user_events WHERE age IS NOT NULL GROUP BY ALL),
sent AS (SELECT * FROM $user_events WHERE receiver_id IS NOT NULL)
SELECT m.event_date, coalesce(s.band, 'unknown') AS sender_age, coalesce(r.band, 'unknown') AS receiver_age,
       count(*) AS messages, count(DISTINCT (m.user_id, m.receiver_id)) AS pairs
FROM sent m
ASOF LEFT JOIN shown ON m.receiver_id = shown.user_id AND m.time >= shown.time
LEFT JOIN $age_band s ON s.age = m.age
LEFT JOIN $age_band r ON r.age = shown.age
GROUP BY ALL
