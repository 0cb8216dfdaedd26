-- Earliest and latest stored start dates.
SELECT CAST(min(start_time) AS DATE) AS first_date, CAST(max(start_time) AS DATE) AS last_date FROM stored_sets
