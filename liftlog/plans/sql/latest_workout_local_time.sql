-- The latest workout's start and end as New York date and clock labels.
WITH latest AS (
  SELECT workout_id, start_time, end_time FROM stored_sets WHERE start_time IS NOT NULL
  ORDER BY start_time DESC, workout_id, end_time DESC NULLS LAST LIMIT 1
)
SELECT workout_id,
       strftime(timezone('America/New_York', timezone('UTC', start_time)), '%-m/%-d/%Y') AS start_date,
       strftime(timezone('America/New_York', timezone('UTC', start_time)), '%-I:%M %p') AS start_clock,
       strftime(timezone('America/New_York', timezone('UTC', end_time)), '%-m/%-d/%Y') AS end_date,
       strftime(timezone('America/New_York', timezone('UTC', end_time)), '%-I:%M %p') AS end_clock
FROM latest
