-- Stored keys held by more than one row or with a null part.
SELECT workout_id, exercise_title, set_index, count(*) AS rows FROM stored_sets
GROUP BY workout_id, exercise_title, set_index
HAVING count(*) > 1 OR workout_id IS NULL OR exercise_title IS NULL OR set_index IS NULL
