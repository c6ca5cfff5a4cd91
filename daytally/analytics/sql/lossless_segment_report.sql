WITH latest AS (
    SELECT event_date, user_id, gender, os, age
    FROM $user_events
    QUALIFY row_number() OVER (
        PARTITION BY event_date, user_id
        ORDER BY time DESC, gender DESC NULLS LAST, os DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
)
SELECT event_date,
       CASE l.gender WHEN 1 THEN 'male' WHEN 0 THEN 'female' ELSE 'unknown' END AS gender,
       coalesce(l.os, 'unknown') AS os, coalesce(b.band, 'unknown') AS age,
       sum(COLUMNS('likes|views|_sent|_received'))::BIGINT
FROM $daily_user_measures
LEFT JOIN latest l USING (event_date, user_id)
LEFT JOIN $age_band b ON l.age = b.age AND b.age >= 0
GROUP BY ALL
