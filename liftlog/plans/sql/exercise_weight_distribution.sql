-- Rows per exercise and known weight, with plain and cumulative shares.
SELECT exercise_title, set_weight_lbs, n AS rows,
       n / sum(n) OVER (PARTITION BY exercise_title) AS share,
       sum(n) OVER (PARTITION BY exercise_title ORDER BY set_weight_lbs)
         / sum(n) OVER (PARTITION BY exercise_title) AS cumulative_share
FROM (SELECT exercise_title, set_weight_lbs, count(*) AS n FROM set_log
      WHERE set_weight_lbs IS NOT NULL AND NOT isnan(set_weight_lbs) GROUP BY ALL)
