SELECT age,
       CASE WHEN age <= 17 THEN '0-17' WHEN age <= 24 THEN '18-24' WHEN age <= 30 THEN '25-30'
            WHEN age <= 45 THEN '31-45' WHEN age <= 60 THEN '46-60' ELSE '60+' END AS band,
       count(*) AS events
FROM $stacked_events
GROUP BY ALL
