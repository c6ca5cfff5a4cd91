WITH staged AS (
    SELECT 'logged' AS stage, * FROM $feed_activity
    UNION ALL BY NAME SELECT 'logged' AS stage, * FROM $messages_sent
    UNION ALL BY NAME SELECT 'logged' AS stage, * FROM $messages_received
    UNION ALL BY NAME SELECT 'matched' AS stage, * FROM $feed_activity
    UNION ALL BY NAME SELECT 'matched' AS stage, * FROM $message_activity
    UNION ALL BY NAME SELECT 'merged' AS stage, * FROM $merged_activity
)
SELECT event_date, measure,
       coalesce(sum(amount) FILTER (stage = 'logged'), 0)::BIGINT AS logged_total,
       coalesce(sum(amount) FILTER (stage = 'matched'), 0)::BIGINT AS matched_total,
       coalesce(sum(amount) FILTER (stage = 'merged'), 0)::BIGINT AS merged_total,
       coalesce(sum(amount) FILTER (stage = 'merged' AND os IS NOT NULL), 0)::BIGINT AS wide_total
FROM staged UNPIVOT INCLUDE NULLS (amount FOR measure IN (likes, views, messages_sent, messages_received))
GROUP BY ALL
