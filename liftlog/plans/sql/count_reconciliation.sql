-- Reported counts against delivered workouts, planned against usable pages.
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
runs AS (SELECT run_id FROM workout_pages UNION SELECT run_id FROM workout_totals),
delivered AS (SELECT run_id, count(DISTINCT w ->> 'id') AS delivered FROM workouts GROUP BY run_id),
pages AS (SELECT run_id, page, bool_or(usable) AS ok FROM fetches GROUP BY run_id, page),
pc AS (SELECT run_id, count(*) FILTER (WHERE ok) AS usable_pages, count(*) FILTER (WHERE NOT ok) AS missing_pages
       FROM pages GROUP BY run_id)
SELECT runs.run_id, CAST(rep.reported AS INTEGER) AS reported, coalesce(d.delivered, 0) AS delivered,
       CAST(ceil(coalesce(rep.reported, 0) / 10.0) AS BIGINT) AS planned_pages,
       coalesce(pc.usable_pages, 0) AS usable_pages, coalesce(pc.missing_pages, 0) AS missing_pages,
       coalesce(d.delivered, 0) - rep.reported AS difference
FROM runs LEFT JOIN rep USING (run_id) LEFT JOIN delivered d USING (run_id) LEFT JOIN pc USING (run_id)
