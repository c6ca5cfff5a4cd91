WITH moments AS (
    SELECT user_id, time, gender, os, age
    FROM $user_events
    WHERE gender IS NOT NULL AND os IS NOT NULL AND age IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY gender DESC, os DESC, age DESC) = 1
),
changes AS (
    SELECT *
    FROM moments
    QUALIFY (gender, os, age) IS DISTINCT FROM lag((gender, os, age)) OVER (PARTITION BY user_id ORDER BY time)
)
SELECT user_id, row_number() OVER in_order AS version, gender, os, age,
       time AS valid_from, lead(time) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY time)
