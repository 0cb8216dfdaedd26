-- Each workout's best weight of an exercise that no earlier start reached.
WITH s AS (SELECT * FROM stored_sets WHERE start_time IS NOT NULL AND NOT isnan(set_weight_lbs)),
     w AS (SELECT exercise_title, workout_id, start_time, max(set_weight_lbs) AS best_weight FROM s GROUP BY ALL),
     p AS (SELECT w.exercise_title, w.workout_id, w.start_time, max(s.set_weight_lbs) AS previous_best
           FROM w JOIN s ON s.exercise_title = w.exercise_title AND s.start_time < w.start_time GROUP BY ALL),
     r AS (SELECT w.exercise_title, w.workout_id, w.start_time, max(s.set_reps) AS reps
           FROM w JOIN s USING (exercise_title, workout_id, start_time)
           WHERE s.set_weight_lbs = w.best_weight GROUP BY ALL)
SELECT exercise_title, workout_id, start_time, best_weight, previous_best, reps
FROM w JOIN r USING (exercise_title, workout_id, start_time)
LEFT JOIN p USING (exercise_title, workout_id, start_time)
WHERE previous_best IS NULL OR best_weight > previous_best
