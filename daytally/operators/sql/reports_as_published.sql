WITH successes AS (SELECT run_date - 1 AS day, started_at FROM report_runs WHERE state = 'success'),
feed_actions AS (
    SELECT * FROM main.feed_actions SEMI JOIN successes ON time::DATE = day AND inserted_at < started_at
),
message_actions AS (
    SELECT * FROM main.message_actions SEMI JOIN successes ON time::DATE = day AND inserted_at < started_at
)
SELECT * FROM $wide_report
