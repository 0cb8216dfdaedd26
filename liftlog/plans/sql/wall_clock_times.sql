-- Rows with both times parsed as written (offset dropped).
SELECT workout_id, workout_title, try_cast(start_time AS TIMESTAMP) AS start_time,
       try_cast(end_time AS TIMESTAMP) AS end_time, exercise_index, exercise_title,
       exercise_notes, set_index, set_weight_lbs, set_reps
FROM set_log
WHERE try_cast(start_time AS TIMESTAMP) IS NOT NULL AND try_cast(end_time AS TIMESTAMP) IS NOT NULL
