SELECT row_number() OVER () AS message_id, time, user_id, reciever_id AS receiver_id
FROM message_actions
WHERE time IS NOT NULL AND user_id <> reciever_id
