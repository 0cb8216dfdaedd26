-- Per exercise: quartiles after filling, inclusive fences and rows kept.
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
)
SELECT exercise_title, count(*) AS rows, any_value(q1) AS q1, any_value(q3) AS q3,
       any_value(lower_fence) AS lower_fence, any_value(upper_fence) AS upper_fence,
       count(*) FILTER (WHERE fw >= lower_fence AND fw <= upper_fence) AS kept
FROM bounded JOIN fences USING (exercise_title)
GROUP BY exercise_title
