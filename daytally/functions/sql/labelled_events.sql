SELECT e.* REPLACE (if(e.gender = 1, 'male', 'female') AS gender, b.band AS age)
FROM $stacked_events e
JOIN $age_band b ON e.age IS NOT DISTINCT FROM b.age
