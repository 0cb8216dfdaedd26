-- Each workout type's share of the total volume in the default range.
WITH bounds AS (
  SELECT CAST(CAST(min(start_time) AS DATE) AS TIMESTAMP) AS lo, CAST(CAST(max(start_time) AS DATE) AS TIMESTAMP) AS hi
  FROM stored_sets
),
ranged AS (
  SELECT s.* FROM stored_sets s, bounds b WHERE s.start_time >= b.lo AND s.start_time <= b.hi
),
t AS (SELECT workout_type, coalesce(sum(volume), 0.0) AS total_volume FROM ranged WHERE workout_type IS NOT NULL GROUP BY 1)
SELECT workout_type, total_volume,
       CASE WHEN sum(total_volume) OVER () = 0 THEN NULL ELSE total_volume / sum(total_volume) OVER () END AS share
FROM t
