SELECT gender, if(gender = 1, 'male', 'female') AS label, count(*) AS events
FROM $stacked_events
GROUP BY ALL
