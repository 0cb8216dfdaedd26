"""Column expressions shared by the operators."""

from liftlog.functions.expressions import (
    DEFAULT_WORKOUT_TYPE,
    KG_TO_LBS,
    WORKOUT_TYPE_RULES,
    calendar_week,
    classify_title,
    duration_minutes,
    exact_weighted_mean,
    exact_weighted_sum,
    format_dashboard_time,
    kg_to_lbs,
    local_clock_label,
    local_date_label,
    missing_to_null,
    parse_utc,
    parse_wall_clock,
    round_half_even,
)
