-- The stored row with the greatest start (smallest id on ties).
WITH latest AS (
  SELECT workout_id, start_time, end_time FROM stored_sets WHERE start_time IS NOT NULL
  ORDER BY start_time DESC, workout_id, end_time DESC NULLS LAST LIMIT 1
)
SELECT * FROM latest
