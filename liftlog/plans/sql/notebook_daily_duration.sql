-- Mean unrounded duration per UTC start date over filled rows.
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
SELECT CAST(try_cast(start_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
       avg(date_diff('microsecond', try_cast(start_time AS TIMESTAMPTZ), try_cast(end_time AS TIMESTAMPTZ)) / 60000000.0) AS avg_duration
FROM imp WHERE try_cast(start_time AS TIMESTAMPTZ) IS NOT NULL GROUP BY 1
