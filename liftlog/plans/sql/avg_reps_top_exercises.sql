-- Mean reps of the ten most frequent exercises after filling.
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
)
SELECT exercise_title, count(*) AS sets, avg(set_reps) AS avg_reps
FROM imp GROUP BY exercise_title
ORDER BY sets DESC, exercise_title LIMIT 10
