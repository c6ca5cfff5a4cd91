SELECT event_date, user_id,
       coalesce(feed_gender, message_gender) AS gender,
       coalesce(feed_os, message_os) AS os,
       coalesce(feed_age, message_age) AS age,
       likes, views, messages_sent, users_sent, messages_received, users_received
FROM $join_feed_messages
