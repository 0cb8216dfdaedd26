-- The latest workout's sets grouped by exercise and numbered from one.
WITH latest AS (
  SELECT workout_id, start_time, end_time FROM stored_sets WHERE start_time IS NOT NULL
  ORDER BY start_time DESC, workout_id, end_time DESC NULLS LAST LIMIT 1
),
d AS (SELECT s.* FROM stored_sets s JOIN latest l USING (workout_id)),
g AS (SELECT exercise_title, min(exercise_index) AS first_index FROM d GROUP BY exercise_title)
SELECT CAST(dense_rank() OVER (ORDER BY g.first_index, g.exercise_title) AS INTEGER) AS exercise_order,
       d.exercise_title,
       CAST(row_number() OVER (PARTITION BY d.exercise_title ORDER BY d.exercise_index, d.set_index) AS INTEGER) AS set_number,
       round_even(d.set_weight_lbs, 0) + 0.0 AS weight,
       d.exercise_notes
FROM d JOIN g USING (exercise_title)
