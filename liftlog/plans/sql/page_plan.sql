-- Pages 1..ceil(count / 10) per run from its latest successful count.
WITH rep AS (
  SELECT run_id, arg_max(workout_count, (fetched_at, fetch_id)) FILTER (WHERE status = 200) AS reported
  FROM workout_totals GROUP BY run_id
),
plan AS (
  SELECT run_id, CAST(unnest(range(1, CAST(ceil(coalesce(reported, 0) / 10.0) AS BIGINT) + 1)) AS INTEGER) AS page
  FROM rep
)
SELECT run_id, page, 10 AS page_size FROM plan
