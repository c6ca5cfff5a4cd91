SELECT event_date, user_id,
       f.gender AS feed_gender, f.os AS feed_os, f.age AS feed_age, likes, views,
       m.gender AS message_gender, m.os AS message_os, m.age AS message_age,
       messages_sent, users_sent, messages_received, users_received
FROM $feed_activity f
FULL JOIN $message_activity m USING (event_date, user_id)
