-- Rows per (exercise, weight value) of the raw set log; NaN reads as null.
SELECT exercise_title, CASE WHEN isnan(set_weight_lbs) THEN NULL ELSE set_weight_lbs END AS set_weight_lbs,
       count(*) AS rows
FROM set_log WHERE exercise_title IS NOT NULL GROUP BY 1, 2
