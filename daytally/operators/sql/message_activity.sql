SELECT s.*, r.messages_received, r.users_received
FROM $messages_sent s
JOIN $messages_received r ON s.event_date = r.event_date AND s.user_id = r.receiver_id
