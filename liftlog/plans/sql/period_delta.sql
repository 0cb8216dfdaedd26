-- Period counts with the dashboard's change label.
WITH as_of AS (SELECT CAST(max(start_time) AS DATE) + 1 AS d FROM stored_sets),
counts AS (
  SELECT count(DISTINCT workout_id) FILTER (WHERE start_time >= CAST(a.d - 30 AS TIMESTAMP)) AS past_month,
         count(DISTINCT workout_id) FILTER (WHERE start_time >= CAST(a.d - 60 AS TIMESTAMP)
                                            AND start_time <= CAST(a.d - 30 AS TIMESTAMP)) AS prev_month
  FROM stored_sets, as_of a
)
SELECT past_month, prev_month, CASE WHEN past_month = 0 AND prev_month = 0 THEN '0%'
            WHEN prev_month = 0 THEN '100% up'
            ELSE printf('%.1f%%', round_even((past_month - prev_month) * 100.0 / prev_month * 10, 0) / 10 + 0.0) END AS delta_label FROM counts
