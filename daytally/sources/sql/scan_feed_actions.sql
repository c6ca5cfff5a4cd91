SELECT time, user_id, action, gender, os, age FROM feed_actions
