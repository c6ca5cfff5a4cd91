WITH involved AS (
    SELECT user_id, event_date, action, receiver_id AS sent_to, NULL::BIGINT AS got_from FROM $stacked_events
    UNION ALL
    SELECT receiver_id, event_date, NULL, NULL, user_id FROM $stacked_events
),
present AS (SELECT DISTINCT user_id, event_date FROM involved)
SELECT p.user_id, p.event_date,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views,
       count(sent_to) AS messages_sent, count(DISTINCT sent_to) AS users_sent,
       count(got_from) AS messages_received, count(DISTINCT got_from) AS users_received,
       count(DISTINCT i.event_date)::INTEGER AS days_present,
       (p.event_date - lag(p.event_date) OVER (PARTITION BY p.user_id ORDER BY p.event_date))::INTEGER
           AS days_since_previous
FROM present p
JOIN involved i ON i.user_id = p.user_id AND i.event_date BETWEEN p.event_date - 6 AND p.event_date
GROUP BY p.user_id, p.event_date
