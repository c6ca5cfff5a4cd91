SELECT * FROM $segment_totals WHERE os IS NOT NULL
