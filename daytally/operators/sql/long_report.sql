SELECT event_date, metric, metric_value, sum(COLUMNS(* EXCLUDE (event_date, metric, metric_value)))::BIGINT
FROM $tag_dimension
GROUP BY ALL
