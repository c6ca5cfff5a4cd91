WITH RECURSIVE links AS MATERIALIZED $contact_links,
reached (user_id, origin) AS (
    SELECT src, src FROM links GROUP BY src HAVING src < min(dst)
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = user_id WHERE dst > origin
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
