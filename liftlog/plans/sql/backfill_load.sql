-- Cleaned set log rows whose stored key is not yet stored (lowest exercise_index wins).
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
kstats AS (
  SELECT exercise_title, avg(fw) AS m, stddev_samp(fw) AS sd, count(*) AS c, min(fw) AS mn, max(fw) AS mx
  FROM kept GROUP BY exercise_title
),
scored AS (
  SELECT kept.*,
         CASE WHEN s.c <= 1 OR s.mn = s.mx OR s.sd IS NULL OR s.sd = 0 THEN 0.0
              ELSE round_even((kept.fw - s.m) / s.sd * 100, 0) / 100 + 0.0 END AS weight_score
  FROM kept JOIN kstats s USING (exercise_title)
),
clean AS (
  SELECT workout_id,
         try_cast(start_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS start_time,
         try_cast(end_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS end_time,
         exercise_index, exercise_title, exercise_notes, set_index,
         fw AS set_weight_lbs, set_reps,
         CASE WHEN contains(lower(workout_title), 'lower') OR contains(lower(workout_title), 'leg') THEN 'Lower'
              WHEN contains(lower(workout_title), 'upper') THEN 'Upper'
              WHEN contains(lower(workout_title), 'pull') THEN 'Pull'
              WHEN contains(lower(workout_title), 'push') THEN 'Push'
              WHEN contains(lower(workout_title), 'full') THEN 'Full Body'
              ELSE 'Other' END AS workout_type,
         round_even(fw * set_reps * 100, 0) / 100 + 0.0 AS volume,
         round_even(date_diff('microsecond', try_cast(start_time AS TIMESTAMPTZ), try_cast(end_time AS TIMESTAMPTZ)) / 60000000.0 * 100, 0) / 100 + 0.0 AS workout_duration,
         weight_score
  FROM scored
),
firsts AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY workout_id, exercise_title, set_index
                                 ORDER BY exercise_index) AS rk FROM clean) WHERE rk = 1
)
SELECT f.* FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM stored_sets s WHERE s.workout_id = f.workout_id
                  AND s.exercise_title = f.exercise_title AND s.set_index = f.set_index)
