WITH feed_actions AS (SELECT * FROM main.feed_actions WHERE inserted_at::DATE <= time::DATE),
message_actions AS (SELECT * FROM main.message_actions WHERE inserted_at::DATE <= time::DATE)
SELECT * FROM $wide_report
