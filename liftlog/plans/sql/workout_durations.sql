-- Per distinct time text pair: UTC instants and minutes.
SELECT DISTINCT workout_id, start_time, end_time,
       try_cast(start_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS start_utc,
       try_cast(end_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS end_utc,
       date_diff('microsecond', try_cast(start_time AS TIMESTAMPTZ), try_cast(end_time AS TIMESTAMPTZ)) / 60000000.0 AS duration_minutes
FROM set_log
