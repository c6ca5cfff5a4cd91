WITH links AS $contact_links,
shared AS (
    SELECT a.src AS user_id, b.src AS suggested_id, count(*) AS shared_contacts
    FROM links a
    JOIN links b ON a.dst = b.dst AND a.src <> b.src
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY shared_contacts DESC, suggested_id)::INTEGER AS place,
       suggested_id, shared_contacts
FROM shared
ANTI JOIN $message_links sent ON sent.src = user_id AND sent.dst = suggested_id
ANTI JOIN $message_links got ON got.dst = user_id AND got.src = suggested_id
QUALIFY place <= 5
