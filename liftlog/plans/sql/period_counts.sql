-- Distinct workouts in the 30 days before the day after the latest start, and the 30 before.
WITH as_of AS (SELECT CAST(max(start_time) AS DATE) + 1 AS d FROM stored_sets),
counts AS (
  SELECT count(DISTINCT workout_id) FILTER (WHERE start_time >= CAST(a.d - 30 AS TIMESTAMP)) AS past_month,
         count(DISTINCT workout_id) FILTER (WHERE start_time >= CAST(a.d - 60 AS TIMESTAMP)
                                            AND start_time <= CAST(a.d - 30 AS TIMESTAMP)) AS prev_month
  FROM stored_sets, as_of a
)
SELECT past_month, prev_month FROM counts
