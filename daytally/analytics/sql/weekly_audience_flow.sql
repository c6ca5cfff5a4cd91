WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week_start FROM $active_days),
firsts AS (SELECT user_id, min(week_start) AS first_week FROM weeks GROUP BY ALL)
SELECT week_start,
       count(*) FILTER (week_start = first_week) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (was_active IS NULL AND week_start > first_week) AS returned_users,
       count(*) FILTER (is_active IS NULL) AS lost_users
FROM (SELECT *, true AS is_active FROM weeks)
FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM weeks) USING (user_id, week_start)
JOIN firsts USING (user_id)
WHERE week_start <= (SELECT max(week_start) FROM weeks)
GROUP BY ALL
