-- Rows of the five most frequent exercises in the default range.
WITH bounds AS (
  SELECT CAST(CAST(min(start_time) AS DATE) AS TIMESTAMP) AS lo, CAST(CAST(max(start_time) AS DATE) AS TIMESTAMP) AS hi
  FROM stored_sets
),
ranged AS (
  SELECT s.* FROM stored_sets s, bounds b WHERE s.start_time >= b.lo AND s.start_time <= b.hi
),
top5 AS (
  SELECT exercise_title FROM ranged WHERE exercise_title IS NOT NULL GROUP BY exercise_title
  ORDER BY count(*) DESC, exercise_title LIMIT 5
)
SELECT ranged.* FROM ranged WHERE exercise_title IN (SELECT exercise_title FROM top5)
