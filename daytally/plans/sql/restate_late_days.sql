SELECT event_date, gender, os, age,
       CASE WHEN o.likes IS NULL THEN 'insert' WHEN n.likes IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       n.likes, n.views, n.messages_sent, n.users_sent, n.messages_received, n.users_received
FROM $earlier_wide_report o
FULL JOIN $wide_report n USING (event_date, gender, os, age)
WHERE [o.likes, o.views, o.messages_sent, o.users_sent, o.messages_received, o.users_received]
      IS DISTINCT FROM [n.likes, n.views, n.messages_sent, n.users_sent, n.messages_received, n.users_received]
