WITH RECURSIVE sent AS MATERIALIZED $timed_exchanges,
source AS (SELECT user_id AS id FROM sent GROUP BY ALL ORDER BY count(DISTINCT receiver_id) DESC, id LIMIT 1),
chains (last_user, last_time) AS (
    SELECT receiver_id, time FROM sent WHERE user_id = (SELECT id FROM source)
    UNION
    SELECT receiver_id, min(time) FROM chains JOIN sent ON user_id = last_user AND time > last_time GROUP BY ALL
)
SELECT last_user AS user_id, (SELECT id FROM source) AS source_id, min(last_time) AS reached_at
FROM chains
WHERE last_user <> (SELECT id FROM source)
GROUP BY last_user
