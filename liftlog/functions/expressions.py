"""Scalar column expressions: units, rounding, titles and times.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pounds per kilogram used when a payload weight is converted.
KG_TO_LBS = 2.205

# Workout type rules: the lower-cased title is tested against each keyword
# group in this order and the first group with a matching substring wins.
WORKOUT_TYPE_RULES = [
    (("lower", "leg"), "Lower"),
    (("upper",), "Upper"),
    (("pull",), "Pull"),
    (("push",), "Push"),
    (("full",), "Full Body"),
]
# Type of a title that matches no rule, including empty and null titles.
DEFAULT_WORKOUT_TYPE = "Other"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """NaN becomes null, so averages skip it instead of propagating it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals the way NumPy does: ``rint(x·10^p)/10^p``.

    Spark's ``round`` and ``bround`` go through the decimal text of the value
    and so round 45 kg · 2.205 up to 99.23; scaling in binary and rounding to
    even gives 99.22. Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def kg_to_lbs(c) -> Column:
    """Kilograms to pounds, rounded half-even to 2 places; null stays null."""
    return round_half_even(_col(c) * F.lit(KG_TO_LBS), 2)


def parse_utc(c) -> Column:
    """ISO 8601 text to a UTC instant without a zone.

    An offset such as ``-05:00`` or ``Z`` is applied; text without one is
    taken as UTC. Null, empty, impossible or wordy text gives null, and so does
    a time without a date. Relies on the UTC session zone that
    ``ensure_session_defaults`` sets.
    """
    dated = ~_col(c).rlike(r"^\s*(T|\d{1,2}:)")
    return F.when(dated, _col(c).try_cast("timestamp")).cast("timestamp_ntz")


def parse_wall_clock(c) -> Column:
    """ISO 8601 text to the wall-clock time written in it, offset dropped."""
    return _col(c).try_cast("timestamp_ntz")


def duration_minutes(start, end) -> Column:
    """End minus start in minutes with fractions; null when either is null."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(60_000_000.0)


def classify_title(c) -> Column:
    """Workout type of a free-text title by the ordered keyword rules."""
    lowered = F.lower(_col(c))
    expr = None
    for keywords, label in WORKOUT_TYPE_RULES:
        cond = None
        for k in keywords:
            hit = lowered.contains(k)
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DEFAULT_WORKOUT_TYPE)


def calendar_week(c):
    """Calendar year and ISO week number of a timestamp, paired as they are.

    2024-12-30 gives (2024, 1): the year is not the ISO week-year.
    """
    c = _col(c)
    return F.year(c), F.weekofyear(c)


def format_dashboard_time(c) -> Column:
    """``MM/dd/yyyy hh.mm AM``: 12-hour clock, zero-padded, seconds dropped."""
    return F.date_format(_col(c), "MM/dd/yyyy hh.mm a")


def _to_local(c, tz: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(c))


def local_date_label(c, tz: str = "America/New_York") -> Column:
    """UTC time to an unpadded local date such as ``3/8/2025``."""
    return F.date_format(_to_local(c, tz), "M/d/yyyy")


def local_clock_label(c, tz: str = "America/New_York") -> Column:
    """UTC time to an unpadded local 12-hour time such as ``11:05 PM``."""
    return F.date_format(_to_local(c, tz), "h:mm a")


# Decimal types for order-independent sums: a weight keeps 10 decimals and a
# row count fits in 12 digits, so a product has 37 digits and a sum of them
# stays exact in DECIMAL(38, 10).
_WEIGHT_DECIMAL = "decimal(24,10)"
_COUNT_DECIMAL = "decimal(12,0)"


def exact_weighted_sum(value, weight=None) -> Column:
    """Sum of value × weight in exact decimal arithmetic.

    A double sum depends on the order in which partitions arrive, so the same
    data could give means that differ in the last bits between runs. Exact
    decimal sums make the statistics independent of partitioning.
    """
    v = _col(value).cast(_WEIGHT_DECIMAL)
    if weight is not None:
        v = v * _col(weight).cast(_COUNT_DECIMAL)
    return F.sum(v)


def exact_weighted_mean(value, weight=None) -> Column:
    """Mean of value (weighted by a count column) from an exact decimal sum."""
    total = exact_weighted_sum(value, weight)
    if weight is None:
        n = F.count(_col(value))
    else:
        n = F.sum(F.when(_col(value).isNotNull(), _col(weight)))
    return F.try_divide(total.cast("double"), n.cast("double"))
