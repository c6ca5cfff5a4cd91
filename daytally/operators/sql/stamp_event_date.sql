SELECT event_date, os, sum(COLUMNS(* EXCLUDE (event_date, gender, os, age)))::BIGINT
FROM $wide_report
GROUP BY ALL
