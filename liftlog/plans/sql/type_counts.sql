-- Set rows per workout type after filling.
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
SELECT CASE WHEN contains(lower(workout_title), 'lower') OR contains(lower(workout_title), 'leg') THEN 'Lower'
              WHEN contains(lower(workout_title), 'upper') THEN 'Upper'
              WHEN contains(lower(workout_title), 'pull') THEN 'Pull'
              WHEN contains(lower(workout_title), 'push') THEN 'Push'
              WHEN contains(lower(workout_title), 'full') THEN 'Full Body'
              ELSE 'Other' END AS workout_type, count(*) AS rows FROM imp GROUP BY 1
