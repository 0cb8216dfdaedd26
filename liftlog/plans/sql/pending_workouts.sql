-- Latest landed versions whose id has no stored row yet.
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
)
SELECT v.id, v.run_id, v.w ->> 'title' AS title, v.w ->> 'start_time' AS start_time,
       CAST((SELECT coalesce(sum(coalesce(json_array_length(e, '$.sets'), 0)), 0)
        FROM unnest(coalesce(json_extract(v.w, '$.exercises[*]'), [])) AS t(e)) AS INTEGER) AS sets
FROM versions v
WHERE v.id NOT IN (SELECT workout_id FROM stored_sets WHERE workout_id IS NOT NULL)
