-- Planned pages a sequential reader keeps before the first unusable page.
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
rep AS (
  SELECT run_id, arg_max(workout_count, (fetched_at, fetch_id)) FILTER (WHERE status = 200) AS reported
  FROM workout_totals GROUP BY run_id
),
plan AS (
  SELECT run_id, CAST(unnest(range(1, CAST(ceil(coalesce(reported, 0) / 10.0) AS BIGINT) + 1)) AS INTEGER) AS page
  FROM rep
),
ok AS (SELECT DISTINCT run_id, page FROM chosen),
marked AS (SELECT p.run_id, p.page, ok.page IS NOT NULL AS usable FROM plan p LEFT JOIN ok USING (run_id, page)),
per_run AS (SELECT run_id, count(*) AS planned_pages, min(page) FILTER (WHERE NOT usable) AS stop_page
            FROM marked GROUP BY run_id),
kept AS (
  SELECT r.run_id, count(DISTINCT x.w ->> 'id') AS kept_workouts
  FROM per_run r JOIN workouts x ON x.run_id = r.run_id
  JOIN plan p ON p.run_id = x.run_id AND p.page = x.page
  WHERE r.stop_page IS NULL OR x.page < r.stop_page
  GROUP BY r.run_id
)
SELECT r.run_id, r.planned_pages, coalesce(r.stop_page - 1, r.planned_pages) AS kept_pages,
       CAST(r.stop_page AS INTEGER) AS stop_page, coalesce(k.kept_workouts, 0) AS kept_workouts
FROM per_run r LEFT JOIN kept k USING (run_id)
