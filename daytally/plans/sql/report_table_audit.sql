WITH amounts AS (
    UNPIVOT $stored_report_rows ON likes, views, messages_sent, users_sent, messages_received, users_received
    INTO NAME measure VALUE amount
),
signed AS (
    SELECT event_date, measure, metric, metric_value, amount FROM amounts WHERE report = 'long'
    UNION ALL
    SELECT event_date, measure, unnest(['gender', 'os', 'age']), unnest([gender, os, age]), -amount
    FROM amounts WHERE report = 'wide'
),
inconsistent AS (
    SELECT event_date FROM signed GROUP BY event_date, measure, metric, metric_value
    HAVING sum(amount) < 0 OR (metric = 'os' AND sum(amount) > 0) OR metric NOT IN ('gender', 'os', 'age')
    UNION
    SELECT event_date FROM amounts GROUP BY event_date, measure
    HAVING sum(amount) FILTER (metric = 'gender') <> sum(amount) FILTER (metric = 'age')
)
SELECT event_date, count(os) AS wide_rows, count(metric) AS long_rows,
       wide_rows - count(DISTINCT (gender, os, age)) FILTER (report = 'wide') AS wide_repeats,
       long_rows - count(DISTINCT (metric, metric_value)) FILTER (report = 'long') AS long_repeats,
       CASE
           WHEN count(DISTINCT metric) FILTER (metric IN ('gender', 'age')) < 2
             OR (count(*) FILTER (metric = 'os') > 0) <> (wide_rows > 0) THEN 'incomplete'
           WHEN wide_repeats + long_repeats > 0 THEN 'repeated'
           WHEN event_date IN (FROM inconsistent) THEN 'inconsistent'
           ELSE 'ok'
       END AS verdict
FROM $stored_report_rows GROUP BY event_date
