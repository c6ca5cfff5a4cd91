SELECT 'feed' AS service, time, time::DATE AS event_date, user_id, action, NULL::BIGINT AS receiver_id,
       gender, os, age, post_id, inserted_at
FROM feed_actions
UNION ALL
SELECT 'message', time, time::DATE, user_id, NULL, reciever_id, gender, os, age, NULL, inserted_at
FROM message_actions
