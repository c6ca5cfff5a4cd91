SELECT event_date, user_id, gender, os, age AS age_years FROM $merged_activity
