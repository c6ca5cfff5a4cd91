SELECT event_date, user_id, measure, amount
FROM $daily_user_measures
UNPIVOT (amount FOR measure IN (likes, views, messages_sent, users_sent, messages_received, users_received))
WHERE amount > 0
