WITH counted AS (
    SELECT service, inserted_at::DATE AS load_date, count(*) AS checked,
           count(*) FILTER (time IS NULL) AS null_time,
           count(*) FILTER (time > inserted_at) AS future_time,
           count(*) FILTER (time <= TIMESTAMP '1970-01-01') AS zero_time,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (gender IS NULL OR gender NOT IN (0, 1)) AS bad_gender,
           count(*) FILTER (age IS NULL OR age < 0 OR age > 120) AS bad_age,
           count(*) FILTER (os IS NULL OR os = '') AS missing_os,
           count(*) FILTER (action IS NULL OR action NOT IN ('view', 'like', 'share', 'comment', 'hide'))
               AS unknown_action,
           count(*) FILTER (receiver_id IS NULL) AS null_receiver
    FROM $stacked_events
    GROUP BY ALL
)
SELECT service, load_date, rule, checked, failed
FROM counted UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (service, load_date, checked))))
WHERE rule <> if(service = 'feed', 'null_receiver', 'unknown_action')
