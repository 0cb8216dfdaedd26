-- Least-squares weight trend per top exercise (x in days since its first start).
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
),
r AS (
  SELECT exercise_title, set_weight_lbs AS y, start_time FROM ranged
  WHERE exercise_title IN (SELECT exercise_title FROM top5) AND set_weight_lbs IS NOT NULL
),
x AS (
  SELECT exercise_title, y,
         date_diff('microsecond', min(start_time) OVER (PARTITION BY exercise_title), start_time) / 86400000000.0 AS x
  FROM r
),
fit AS (
  SELECT exercise_title, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         regr_r2(y, x) AS r2, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, count(*) AS n
  FROM x GROUP BY exercise_title
)
SELECT exercise_title,
       CASE WHEN sxx = 0 THEN NULL ELSE slope END AS slope,
       CASE WHEN sxx = 0 THEN NULL ELSE intercept END AS intercept,
       CASE WHEN sxx = 0 THEN NULL WHEN syy = 0 THEN 1.0 ELSE r2 END AS r2,
       n
FROM fit
