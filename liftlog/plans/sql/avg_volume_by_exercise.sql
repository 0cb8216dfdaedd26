-- Mean set volume per exercise in the default range.
WITH bounds AS (
  SELECT CAST(CAST(min(start_time) AS DATE) AS TIMESTAMP) AS lo, CAST(CAST(max(start_time) AS DATE) AS TIMESTAMP) AS hi
  FROM stored_sets
),
ranged AS (
  SELECT s.* FROM stored_sets s, bounds b WHERE s.start_time >= b.lo AND s.start_time <= b.hi
)
SELECT exercise_title, avg(volume) AS avg_volume FROM ranged WHERE exercise_title IS NOT NULL GROUP BY 1
