WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, measure ORDER BY amount) AS i,
           count(*) OVER (PARTITION BY event_date, measure) AS n
    FROM $positive_amounts
)
SELECT event_date, measure, count(*) AS users, sum(amount)::BIGINT AS total,
       min(amount) FILTER (100 * i >= 50 * n) AS p50,
       min(amount) FILTER (100 * i >= 90 * n) AS p90,
       min(amount) FILTER (100 * i >= 99 * n) AS p99,
       sum((2 * i - n - 1) * amount) / (count(*) * sum(amount)) AS gini
FROM ranked
GROUP BY event_date, measure
