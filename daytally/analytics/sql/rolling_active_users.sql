SELECT d.event_date,
       count(DISTINCT user_id) FILTER (a.event_date = d.event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (a.event_date > d.event_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT event_date FROM $active_days) d
JOIN $active_days a ON a.event_date BETWEEN d.event_date - 27 AND d.event_date
GROUP BY d.event_date
