-- Sums per start date, workout type and exercise; rows that start at midnight are apart.
SELECT CAST(start_time AS DATE) AS start_date, start_time = date_trunc('day', start_time) AS at_midnight,
       workout_type, exercise_title, count(*) AS sets,
       coalesce(sum(volume) FILTER (NOT isnan(volume)), 0) AS total_volume,
       count(volume) FILTER (NOT isnan(volume)) AS volume_sets,
       coalesce(sum(workout_duration) FILTER (NOT isnan(workout_duration)), 0) AS total_duration,
       count(workout_duration) FILTER (NOT isnan(workout_duration)) AS duration_sets
FROM stored_sets WHERE start_time IS NOT NULL GROUP BY ALL
