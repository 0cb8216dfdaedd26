-- Distinct workouts per (calendar year, ISO week).
WITH weeks AS (
  SELECT year(start_time) AS year, weekofyear(start_time) AS week, count(DISTINCT workout_id) AS workouts
  FROM stored_sets WHERE start_time IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, CAST(week AS INTEGER) AS week, workouts FROM weeks
