-- Set rows per duration bin, twenty equal-width bins over the default range.
WITH bounds AS (
  SELECT CAST(CAST(min(start_time) AS DATE) AS TIMESTAMP) AS lo, CAST(CAST(max(start_time) AS DATE) AS TIMESTAMP) AS hi
  FROM stored_sets
),
ranged AS (
  SELECT s.* FROM stored_sets s, bounds b WHERE s.start_time >= b.lo AND s.start_time <= b.hi
),
d AS (SELECT workout_duration AS d FROM ranged WHERE workout_duration IS NOT NULL),
b AS (SELECT min(d) AS lo, max(d) AS hi, (max(d) - min(d)) / 20.0 AS w FROM d),
binned AS (
  SELECT CAST(CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((d.d - b.lo) / b.w) + 1, 20) END AS INTEGER) AS bin
  FROM d, b
)
SELECT bin, b.lo + (bin - 1) * b.w AS lower, b.lo + (bin - 1) * b.w + b.w AS upper, count(*) AS rows
FROM binned, b GROUP BY bin, b.lo, b.w
