SELECT event_date, measure,
       row_number() OVER (PARTITION BY event_date, measure ORDER BY amount DESC, user_id)::INTEGER AS place,
       user_id, amount
FROM $positive_amounts
QUALIFY place <= 10
