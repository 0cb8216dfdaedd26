-- Percent null per column: raw (non-zero only), after filling, after dropping.
WITH raw AS (SELECT * FROM set_log),
fill AS (
  SELECT exercise_title, avg(CASE WHEN isnan(set_weight_lbs) THEN NULL ELSE set_weight_lbs END) AS fill_weight
  FROM set_log WHERE exercise_title IS NOT NULL GROUP BY exercise_title
),
filled AS (
  SELECT r.* REPLACE (coalesce(CASE WHEN isnan(r.set_weight_lbs) THEN NULL ELSE r.set_weight_lbs END, f.fill_weight) AS set_weight_lbs)
  FROM raw r LEFT JOIN fill f USING (exercise_title)
),
dropped AS (SELECT * FROM filled WHERE set_weight_lbs IS NOT NULL),
stages AS (
  SELECT 'raw' AS stage, * FROM raw
  UNION ALL SELECT 'imputed', * FROM filled
  UNION ALL SELECT 'dropped', * FROM dropped
),
pcts AS (
  SELECT stage, unnest([
    {'column': 'workout_id', 'pct': 100.0 * count(*) FILTER (WHERE workout_id IS NULL) / count(*)},
    {'column': 'workout_title', 'pct': 100.0 * count(*) FILTER (WHERE workout_title IS NULL) / count(*)},
    {'column': 'start_time', 'pct': 100.0 * count(*) FILTER (WHERE start_time IS NULL) / count(*)},
    {'column': 'end_time', 'pct': 100.0 * count(*) FILTER (WHERE end_time IS NULL) / count(*)},
    {'column': 'exercise_index', 'pct': 100.0 * count(*) FILTER (WHERE exercise_index IS NULL) / count(*)},
    {'column': 'exercise_title', 'pct': 100.0 * count(*) FILTER (WHERE exercise_title IS NULL) / count(*)},
    {'column': 'exercise_notes', 'pct': 100.0 * count(*) FILTER (WHERE exercise_notes IS NULL) / count(*)},
    {'column': 'set_index', 'pct': 100.0 * count(*) FILTER (WHERE set_index IS NULL) / count(*)},
    {'column': 'set_weight_lbs', 'pct': 100.0 * count(*) FILTER (WHERE set_weight_lbs IS NULL OR isnan(set_weight_lbs)) / count(*)},
    {'column': 'set_reps', 'pct': 100.0 * count(*) FILTER (WHERE set_reps IS NULL) / count(*)}
  ], recursive := true)
  FROM stages GROUP BY stage
)
SELECT stage, "column", pct FROM pcts WHERE stage <> 'raw' OR pct > 0
