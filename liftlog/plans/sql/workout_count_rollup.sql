-- Workouts per start slot and the slot before it; the midnight slot of a date comes first.
WITH slots AS (
  SELECT DISTINCT workout_id, CAST(start_time AS DATE) AS d, start_time = date_trunc('day', start_time) AS m
  FROM stored_sets WHERE start_time IS NOT NULL
)
SELECT a.d AS start_date, a.m AS at_midnight, b.d AS previous_date, b.m AS previous_at_midnight, count(*) AS workouts
FROM slots a LEFT JOIN LATERAL (
  SELECT d, m FROM slots b WHERE b.workout_id = a.workout_id AND (b.d, NOT b.m) < (a.d, NOT a.m)
  ORDER BY d DESC, m LIMIT 1) b ON true
GROUP BY ALL
