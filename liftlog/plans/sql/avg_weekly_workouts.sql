-- Mean weekly distinct workouts over weeks that had any, to one place.
WITH weeks AS (
  SELECT year(start_time) AS year, weekofyear(start_time) AS week, count(DISTINCT workout_id) AS workouts
  FROM stored_sets WHERE start_time IS NOT NULL GROUP BY 1, 2
)
SELECT round_even(avg(workouts) * 10, 0) / 10 + 0.0 AS avg_weekly_workouts FROM weeks
