WITH starts AS (
    SELECT a.user_id, a.event_date AS first_day
    FROM $active_days a
    ANTI JOIN $active_days b ON a.user_id = b.user_id AND b.event_date = a.event_date - 1
),
runs AS (
    SELECT a.user_id, first_day, max(event_date) AS last_day, count(*) AS days
    FROM $active_days a
    ASOF JOIN starts s ON a.user_id = s.user_id AND a.event_date >= s.first_day
    GROUP BY ALL
)
SELECT user_id, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start,
       max(if(last_day = (SELECT max(last_day) FROM runs), days, 0)) AS current_days
FROM runs
GROUP BY user_id
