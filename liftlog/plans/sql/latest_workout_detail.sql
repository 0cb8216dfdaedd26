-- All stored sets of the latest workout with dashboard-formatted times.
WITH latest AS (
  SELECT workout_id, start_time, end_time FROM stored_sets WHERE start_time IS NOT NULL
  ORDER BY start_time DESC, workout_id, end_time DESC NULLS LAST LIMIT 1
)
SELECT strftime(s.start_time, '%m/%d/%Y %I.%M %p') AS starttime,
       strftime(s.end_time, '%m/%d/%Y %I.%M %p') AS endtime,
       s.exercise_title, s.exercise_notes, s.set_weight_lbs, s.workout_type, s.workout_duration,
       s.exercise_index, s.set_index
FROM stored_sets s JOIN latest l USING (workout_id)
ORDER BY s.exercise_index, s.set_index
