WITH members AS (SELECT user_id, min(event_date) AS cohort_date FROM $active_days GROUP BY ALL),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_date, (event_date - cohort_date)::INTEGER AS day_offset, cohort_size,
       count(*) AS retained, count(*) / cohort_size AS retention
FROM $active_days
JOIN members USING (user_id)
JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day_offset, cohort_size
