-- Every logged set with its copies and what a load makes of it.
WITH raw AS (
  SELECT *, CASE WHEN isnan(set_weight_lbs) THEN NULL ELSE set_weight_lbs END AS w
  FROM set_log
),
fill AS (
  SELECT exercise_title, avg(w) AS fill_weight
  FROM raw WHERE exercise_title IS NOT NULL GROUP BY exercise_title
),
imp AS (
  SELECT raw.*, coalesce(raw.w, fill.fill_weight) AS fw, raw.w IS NULL AS imputed
  FROM raw JOIN fill USING (exercise_title)
  WHERE coalesce(raw.w, fill.fill_weight) IS NOT NULL
),
fences AS (
  SELECT exercise_title, count(*) AS n,
         quantile_cont(fw, 0.25) AS q1, quantile_cont(fw, 0.75) AS q3
  FROM imp GROUP BY exercise_title
),
bounded AS (
  SELECT imp.*, f.q1 - 1.5 * (f.q3 - f.q1) AS lower_fence, f.q3 + 1.5 * (f.q3 - f.q1) AS upper_fence
  FROM imp JOIN fences f USING (exercise_title)
),
kept AS (
  SELECT * FROM bounded WHERE fw >= lower_fence AND fw <= upper_fence
),
sets AS (
  SELECT workout_id, exercise_index, set_index, any_value(exercise_title) AS exercise_title, count(*) AS copies
  FROM set_log GROUP BY 1, 2, 3
)
SELECT s.*, CASE
  WHEN NOT EXISTS (SELECT 1 FROM imp i WHERE i.workout_id = s.workout_id AND i.exercise_index = s.exercise_index AND i.set_index = s.set_index) THEN 'unweighted'
  WHEN NOT EXISTS (SELECT 1 FROM kept k WHERE k.workout_id = s.workout_id AND k.exercise_index = s.exercise_index AND k.set_index = s.set_index) THEN 'outlier'
  WHEN EXISTS (SELECT 1 FROM kept k WHERE k.workout_id = s.workout_id AND k.exercise_title = s.exercise_title AND k.set_index = s.set_index AND k.exercise_index < s.exercise_index) THEN 'shadowed'
  WHEN EXISTS (SELECT 1 FROM stored_sets t WHERE t.workout_id = s.workout_id AND t.exercise_title = s.exercise_title AND t.set_index = s.set_index) THEN 'stored'
  ELSE 'new' END AS fate
FROM sets s
