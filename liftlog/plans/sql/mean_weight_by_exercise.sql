-- Mean known weight per exercise before filling.
SELECT exercise_title, avg(CASE WHEN isnan(set_weight_lbs) THEN NULL ELSE set_weight_lbs END) AS mean_weight
FROM set_log WHERE exercise_title IS NOT NULL GROUP BY exercise_title
