-- Each distinct title with its workout type.
SELECT workout_title, CASE WHEN contains(lower(workout_title), 'lower') OR contains(lower(workout_title), 'leg') THEN 'Lower'
              WHEN contains(lower(workout_title), 'upper') THEN 'Upper'
              WHEN contains(lower(workout_title), 'pull') THEN 'Pull'
              WHEN contains(lower(workout_title), 'push') THEN 'Push'
              WHEN contains(lower(workout_title), 'full') THEN 'Full Body'
              ELSE 'Other' END AS workout_type, count(*) AS rows
FROM set_log GROUP BY workout_title
