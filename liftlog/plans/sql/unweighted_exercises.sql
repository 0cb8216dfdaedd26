-- Exercises whose weights are all null or NaN.
SELECT exercise_title, count(*) AS rows, count(DISTINCT workout_id) AS workouts
FROM set_log WHERE exercise_title IS NOT NULL
GROUP BY exercise_title
HAVING count(*) FILTER (WHERE set_weight_lbs IS NOT NULL AND NOT isnan(set_weight_lbs)) = 0
