WITH stored AS (SELECT DISTINCT * FROM $stored_report_rows),
amounts AS (
    UNPIVOT stored ON likes, views, messages_sent, users_sent, messages_received, users_received
    INTO NAME measure VALUE amount
),
signed AS (
    SELECT event_date, extracted_at, measure, metric, metric_value, amount FROM amounts WHERE report = 'long'
    UNION ALL
    SELECT event_date, extracted_at, measure, unnest(['gender', 'os', 'age']), unnest([gender, os, age]), -amount
    FROM amounts WHERE report = 'wide'
),
sound AS (
    SELECT event_date, extracted_at FROM stored GROUP BY event_date, extracted_at
    HAVING bool_or(report = 'wide') AND list_sort(list_distinct(list(metric))) = ['age', 'gender', 'os']
       AND count(*) = count(DISTINCT (gender, os, age, metric, metric_value))
    EXCEPT
    SELECT event_date, extracted_at FROM signed GROUP BY event_date, extracted_at, measure, metric, metric_value
    HAVING sum(amount) < 0 OR (metric = 'os' AND sum(amount) > 0)
    EXCEPT
    SELECT event_date, extracted_at FROM amounts GROUP BY event_date, extracted_at, measure
    HAVING sum(amount) FILTER (metric = 'gender') <> sum(amount) FILTER (metric = 'age')
)
SELECT * FROM stored
SEMI JOIN (SELECT event_date, max(extracted_at) AS extracted_at FROM sound GROUP BY ALL) USING (event_date, extracted_at)
