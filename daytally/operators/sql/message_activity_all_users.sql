SELECT coalesce(s.event_date, r.event_date) AS event_date, coalesce(s.user_id, r.receiver_id) AS user_id,
       gender, os, age,
       coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent,
       coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
FROM $messages_sent s
FULL JOIN $messages_received r ON s.event_date = r.event_date AND s.user_id = r.receiver_id
WHERE coalesce(s.user_id, r.receiver_id) IS NOT NULL
