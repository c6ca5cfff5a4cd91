SELECT time, user_id, reciever_id AS receiver_id, gender, os, age FROM message_actions
