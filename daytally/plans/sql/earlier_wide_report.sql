WITH feed_actions AS (SELECT * FROM main.feed_actions WHERE inserted_at < TIMESTAMP '2024-02-05'),
message_actions AS (SELECT * FROM main.message_actions WHERE inserted_at < TIMESTAMP '2024-02-05')
SELECT * FROM $wide_report
