SELECT * FROM $segment_totals UNPIVOT (metric_value FOR metric IN (gender, os, age))
