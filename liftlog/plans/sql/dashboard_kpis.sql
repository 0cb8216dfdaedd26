-- Dashboard header figures.
WITH as_of AS (SELECT CAST(max(start_time) AS DATE) + 1 AS d FROM stored_sets),
counts AS (
  SELECT count(DISTINCT workout_id) FILTER (WHERE start_time >= CAST(a.d - 30 AS TIMESTAMP)) AS past_month,
         count(DISTINCT workout_id) FILTER (WHERE start_time >= CAST(a.d - 60 AS TIMESTAMP)
                                            AND start_time <= CAST(a.d - 30 AS TIMESTAMP)) AS prev_month
  FROM stored_sets, as_of a
),
weeks AS (
  SELECT year(start_time) AS year, weekofyear(start_time) AS week, count(DISTINCT workout_id) AS workouts
  FROM stored_sets WHERE start_time IS NOT NULL GROUP BY 1, 2
),
total AS (
  SELECT arg_max(workout_count, (fetched_at, fetch_id)) AS t FROM workout_totals WHERE status = 200
)
SELECT CAST(coalesce((SELECT t FROM total), 0) AS INTEGER) AS total_workouts, past_month, prev_month,
       CASE WHEN past_month = 0 AND prev_month = 0 THEN '0%'
            WHEN prev_month = 0 THEN '100% up'
            ELSE printf('%.1f%%', round_even((past_month - prev_month) * 100.0 / prev_month * 10, 0) / 10 + 0.0) END AS delta_label,
       (SELECT round_even(avg(workouts) * 10, 0) / 10 + 0.0 FROM weeks) AS avg_weekly_workouts
FROM counts
