WITH RECURSIVE ballots AS MATERIALIZED (
    SELECT * FROM $contact_links
    UNION ALL
    SELECT src, src, max(weight) FROM $contact_links GROUP BY src
),
labels (iteration, user_id, community_id) AS (
    SELECT DISTINCT 0, src, src FROM ballots
    UNION ALL
    SELECT iteration + 1, dst, first(community_id ORDER BY votes DESC, community_id)
    FROM (
        SELECT iteration, dst, community_id, sum(weight) AS votes
        FROM labels
        JOIN ballots ON src = user_id
        WHERE iteration < 10
        GROUP BY ALL
    )
    GROUP BY iteration, dst
)
SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM labels
WHERE iteration = 10
