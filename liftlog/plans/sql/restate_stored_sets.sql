-- Every key of the stored table and of all raw history cleaned anew, with what becomes of it.
WITH fetches AS (
  SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
            THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.workouts') = 'ARRAY', false)
            ELSE false END AS usable
  FROM workout_pages
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, fetch_id DESC) AS rk
    FROM fetches WHERE usable) WHERE rk = 1
),
workouts AS (
  SELECT c.run_id, c.page, c.fetch_id, c.fetched_at, w.pos, w.w
  FROM chosen c, LATERAL (SELECT unnest(json_extract(c.body, '$.workouts[*]')) AS w,
                                 generate_subscripts(json_extract(c.body, '$.workouts[*]'), 1) AS pos) w
),
versions AS (
  SELECT w ->> 'id' AS id, arg_max(w, (run_id, fetched_at, fetch_id, pos)) AS w,
         arg_max(run_id, (run_id, fetched_at, fetch_id, pos)) AS run_id,
         min(run_id) AS first_run_id, count(DISTINCT run_id) AS runs
  FROM workouts WHERE w ->> 'id' IS NOT NULL GROUP BY 1
),
landed AS (
SELECT x.w ->> 'id' AS workout_id, x.w ->> 'title' AS workout_title,
       x.w ->> 'start_time' AS start_time, x.w ->> 'end_time' AS end_time,
       CAST(e ->> 'index' AS INTEGER) AS exercise_index, e ->> 'title' AS exercise_title,
       e ->> 'notes' AS exercise_notes, CAST(s ->> 'index' AS INTEGER) AS set_index,
       round_even(CAST(s ->> 'weight_kg' AS DOUBLE) * 2.205 * 100, 0) / 100 + 0.0 AS set_weight_lbs,
       CAST(s ->> 'reps' AS INTEGER) AS set_reps
FROM versions x,
     LATERAL (SELECT unnest(coalesce(json_extract(x.w, '$.exercises[*]'), [])) AS e) ex,
     LATERAL (SELECT unnest(coalesce(json_extract(ex.e, '$.sets[*]'), [])) AS s) st
),
history AS (
  SELECT * FROM landed
  UNION ALL BY NAME
  SELECT * FROM set_log WHERE workout_id NOT IN (SELECT id FROM versions)
),
raw AS (
  SELECT *, CASE WHEN isnan(set_weight_lbs) THEN NULL ELSE set_weight_lbs END AS w
  FROM history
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
SELECT coalesce(f.workout_id, s.workout_id) AS workout_id, coalesce(f.exercise_title, s.exercise_title) AS exercise_title, coalesce(f.set_index, s.set_index) AS set_index,
       CASE WHEN f.workout_id IS NULL THEN s.start_time ELSE f.start_time END AS start_time,
       CASE WHEN f.workout_id IS NULL THEN s.end_time ELSE f.end_time END AS end_time,
       CASE WHEN f.workout_id IS NULL THEN s.exercise_index ELSE f.exercise_index END AS exercise_index,
       CASE WHEN f.workout_id IS NULL THEN s.exercise_notes ELSE f.exercise_notes END AS exercise_notes,
       CASE WHEN f.workout_id IS NULL THEN s.set_weight_lbs ELSE f.set_weight_lbs END AS set_weight_lbs,
       CASE WHEN f.workout_id IS NULL THEN s.set_reps ELSE f.set_reps END AS set_reps,
       CASE WHEN f.workout_id IS NULL THEN s.workout_type ELSE f.workout_type END AS workout_type,
       CASE WHEN f.workout_id IS NULL THEN s.volume ELSE f.volume END AS volume,
       CASE WHEN f.workout_id IS NULL THEN s.workout_duration ELSE f.workout_duration END AS workout_duration,
       CASE WHEN f.workout_id IS NULL THEN s.weight_score ELSE f.weight_score END AS weight_score,
       CASE WHEN s.workout_id IS NULL THEN 'added' WHEN f.workout_id IS NULL THEN 'removed'
            WHEN (f.start_time IS NOT DISTINCT FROM s.start_time) AND
            (f.end_time IS NOT DISTINCT FROM s.end_time) AND
            (f.exercise_index IS NOT DISTINCT FROM s.exercise_index) AND
            (f.exercise_notes IS NOT DISTINCT FROM s.exercise_notes) AND
            (f.set_weight_lbs IS NOT DISTINCT FROM s.set_weight_lbs OR abs(f.set_weight_lbs - s.set_weight_lbs) <= 1e-9 * greatest(abs(f.set_weight_lbs), abs(s.set_weight_lbs))) AND
            (f.set_reps IS NOT DISTINCT FROM s.set_reps) AND
            (f.workout_type IS NOT DISTINCT FROM s.workout_type) AND
            (f.volume IS NOT DISTINCT FROM s.volume OR abs(f.volume - s.volume) <= 1e-9 * greatest(abs(f.volume), abs(s.volume))) AND
            (f.workout_duration IS NOT DISTINCT FROM s.workout_duration OR abs(f.workout_duration - s.workout_duration) <= 1e-9 * greatest(abs(f.workout_duration), abs(s.workout_duration))) AND
            (f.weight_score IS NOT DISTINCT FROM s.weight_score OR abs(f.weight_score - s.weight_score) <= 1e-9 * greatest(abs(f.weight_score), abs(s.weight_score))) THEN 'unchanged'
            ELSE 'changed' END AS change
FROM firsts f FULL JOIN stored_sets s
  ON f.workout_id = s.workout_id AND f.exercise_title = s.exercise_title AND f.set_index = s.set_index
