SELECT event_date, gender, os, age, coalesce(sum(COLUMNS(* EXCLUDE (event_date, gender, os, age))), 0)::BIGINT
FROM $user_activity
GROUP BY event_date, CUBE (gender, os, age)
HAVING os IS NOT NULL OR grouping(os) = 1
