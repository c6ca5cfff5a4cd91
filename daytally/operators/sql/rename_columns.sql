SELECT * REPLACE ('platform' AS metric) FROM $slice_by_os
