-- Workouts first delivered by a later run though they started two days before it.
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
run_time AS (SELECT run_id, min(fetched_at) AS t FROM workout_pages GROUP BY run_id),
parsed AS (
  SELECT v.id, v.first_run_id,
         try_cast(v.w ->> 'start_time' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS start_time, rt.t
  FROM versions v JOIN run_time rt ON rt.run_id = v.first_run_id
  WHERE v.first_run_id <> (SELECT min(run_id) FROM workout_pages)
)
SELECT id, first_run_id, start_time, date_diff('microsecond', start_time, t) / 86400000000.0 AS lag_days
FROM parsed
WHERE start_time IS NOT NULL AND date_diff('microsecond', start_time, t) / 86400000000.0 >= 2
