WITH links AS $contact_links,
closed AS (
    SELECT a.src, count(*) AS found
    FROM links a
    JOIN links b ON b.src = a.dst AND b.src < b.dst
    JOIN links c ON c.src = b.dst AND c.dst = a.src
    GROUP BY ALL
)
SELECT src AS user_id, count(*) AS contacts, coalesce(any_value(found), 0) AS triangles,
       triangles / nullif(contacts * (contacts - 1) / 2, 0) AS clustering
FROM links
LEFT JOIN closed USING (src)
GROUP BY src
