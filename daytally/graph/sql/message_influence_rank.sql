WITH RECURSIVE links AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM $message_links
),
users AS MATERIALIZED (SELECT id, count(*) OVER () AS n FROM (SELECT src AS id FROM links UNION SELECT dst FROM links)),
ranks (iteration, user_id, score) AS (
    SELECT 0, id, 1 / n FROM users
    UNION ALL
    SELECT iteration + 1, user_id,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(user_id IN (SELECT src FROM links), 0, score)) OVER () / n)
    FROM ranks
    JOIN users ON id = user_id
    LEFT JOIN (SELECT dst, sum(score * share) AS inflow FROM ranks JOIN links ON src = user_id GROUP BY dst)
           ON dst = user_id
    WHERE iteration < 20
)
SELECT user_id, score FROM ranks WHERE iteration = 20
