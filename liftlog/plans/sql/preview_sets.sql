-- The first ten raw rows in (workout_id, exercise_index, set_index) order.
SELECT * FROM set_log ORDER BY workout_id, exercise_index, set_index LIMIT 10
