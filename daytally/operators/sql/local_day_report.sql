WITH feed_actions AS (SELECT * REPLACE (time + INTERVAL 330 MINUTE AS time) FROM main.feed_actions),
message_actions AS (SELECT * REPLACE (time + INTERVAL 330 MINUTE AS time) FROM main.message_actions)
SELECT * FROM $long_report
