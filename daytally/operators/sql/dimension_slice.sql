SELECT event_date, 'age_years' AS metric, age::VARCHAR AS metric_value,
       coalesce(sum(COLUMNS(* EXCLUDE (event_date, user_id, gender, os, age))), 0)::BIGINT
FROM $merged_activity
WHERE age IS NOT NULL
GROUP BY ALL
