-- Summary statistics of the numeric raw columns.
WITH v AS (
  SELECT 'exercise_index' AS "column", CAST(exercise_index AS DOUBLE) AS x FROM set_log
  UNION ALL SELECT 'set_index', CAST(set_index AS DOUBLE) FROM set_log
  UNION ALL SELECT 'set_weight_lbs', CASE WHEN isnan(set_weight_lbs) THEN NULL ELSE set_weight_lbs END FROM set_log
  UNION ALL SELECT 'set_reps', CAST(set_reps AS DOUBLE) FROM set_log
)
SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM v GROUP BY "column"
