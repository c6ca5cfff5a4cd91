SELECT *
FROM $labelled_events UNPIVOT (metric_value FOR metric IN (gender, os, age))
WHERE time IS NOT NULL AND user_id IS NOT NULL
