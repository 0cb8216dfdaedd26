"""Dashboard reports over the stored table.

Every report is a small aggregate of ``stored`` or of ``ranged`` (the stored
rows inside the date range). The range filter is a plain comparison on
start_time, so it reaches the parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions import expressions as X

DEFAULT_TOP_K = 5
HISTOGRAM_BINS = 20
PERIOD_DAYS = 30


def date_bounds(stored: DataFrame) -> DataFrame:
    """UTC dates of the earliest and latest non-null start."""
    return stored.agg(F.to_date(F.min("start_time")).alias("first_date"),
                      F.to_date(F.max("start_time")).alias("last_date"))


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def filter_date_range(stored: DataFrame, start_date=None, end_date=None,
                      include_end_day: bool = False) -> DataFrame:
    """Rows with start_date 00:00 <= start_time <= end_date 00:00.

    The end bound is midnight at the start of end_date, so later times on the
    end date fall out unless ``include_end_day``. Missing bounds default to
    the table's date_bounds, computed as scalar subqueries.
    """
    bounds = None
    if start_date is None or end_date is None:
        bounds = date_bounds(stored)
    lo = _as_date(start_date) if start_date is not None else \
        bounds.select("first_date").scalar()
    hi = _as_date(end_date) if end_date is not None else \
        bounds.select("last_date").scalar()
    lo_ts = lo.cast("timestamp_ntz")
    if include_end_day:
        return stored.where((F.col("start_time") >= lo_ts)
                            & (F.col("start_time") < F.date_add(hi, 1).cast("timestamp_ntz")))
    return stored.where(F.col("start_time").between(lo_ts, hi.cast("timestamp_ntz")))


def latest_workout(stored: DataFrame) -> DataFrame:
    """Id, start and end of the row with the greatest start; smallest id on ties."""
    return (stored.where(F.col("start_time").isNotNull())
                  .select("workout_id", "start_time", "end_time")
                  .orderBy(F.col("start_time").desc(), F.col("workout_id").asc_nulls_last(),
                           F.col("end_time").desc_nulls_last())
                  .limit(1))


def latest_workout_detail(stored: DataFrame) -> DataFrame:
    """All stored sets of the latest workout with dashboard-formatted times."""
    top = latest_workout(stored).select("workout_id")
    rows = stored.join(F.broadcast(top), "workout_id", "left_semi")
    return (rows.select(X.format_dashboard_time("start_time").alias("starttime"),
                        X.format_dashboard_time("end_time").alias("endtime"),
                        "exercise_title", "exercise_notes", "set_weight_lbs", "workout_type",
                        "workout_duration", "exercise_index", "set_index")
                .orderBy("exercise_index", "set_index"))


def number_sets(detail: DataFrame) -> DataFrame:
    """Group the latest workout's sets by exercise, number them from 1, round weights.

    The input is one workout's sets, so the unpartitioned window that orders
    its exercises holds a single workout.
    """
    by_ex = Window.partitionBy("exercise_title")
    ordered = by_ex.orderBy("exercise_index", "set_index")
    groups = detail.withColumn("_first", F.min("exercise_index").over(by_ex))
    ex_order = Window.orderBy("_first", "exercise_title")
    return (groups.withColumn("set_number", F.row_number().over(ordered))
                  .withColumn("exercise_order", F.dense_rank().over(ex_order))
                  .select(F.col("exercise_order").cast("int"), "exercise_title",
                          F.col("set_number").cast("int"),
                          X.round_half_even("set_weight_lbs", 0).alias("weight"),
                          "exercise_notes"))


def latest_workout_local_time(stored: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """The latest workout's start and end as local date and 12-hour clock labels."""
    top = latest_workout(stored)
    return top.select("workout_id",
                      X.local_date_label("start_time", tz).alias("start_date"),
                      X.local_clock_label("start_time", tz).alias("start_clock"),
                      X.local_date_label("end_time", tz).alias("end_date"),
                      X.local_clock_label("end_time", tz).alias("end_clock"))


def period_counts(stored: DataFrame, as_of, days: int = PERIOD_DAYS) -> DataFrame:
    """Distinct workouts started since as_of − days, and in the period before it.

    The current period has no upper bound; a start exactly at the shared
    midnight counts in both.
    """
    d = _as_date(as_of)
    cut = F.date_sub(d, days).cast("timestamp_ntz")
    prev = F.date_sub(d, 2 * days).cast("timestamp_ntz")
    st = F.col("start_time")
    return stored.where(st >= prev).agg(
        F.count_distinct(F.when(st >= cut, F.col("workout_id"))).alias("past_month"),
        F.count_distinct(F.when((st >= prev) & (st <= cut), F.col("workout_id")))
         .alias("prev_month"))


def delta_label(current: Column, previous: Column) -> Column:
    """'0%', '100% up', or the percent change to one place with a % sign."""
    pct = F.try_divide((current - previous).cast("double") * F.lit(100.0), previous.cast("double"))
    text = F.format_string("%.1f%%", X.round_half_even(pct, 1))
    return (F.when((current == 0) & (previous == 0), F.lit("0%"))
             .when(previous == 0, F.lit("100% up"))
             .otherwise(text))


def period_delta(stored: DataFrame, as_of, days: int = PERIOD_DAYS) -> DataFrame:
    counts = period_counts(stored, as_of, days)
    return counts.withColumn("delta_label", delta_label(F.col("past_month"), F.col("prev_month")))


def weekly_workout_counts(stored: DataFrame, iso_year: bool = False) -> DataFrame:
    """Distinct workouts per (calendar year, ISO week) of their start."""
    st = F.col("start_time")
    year = F.expr("extract(YEAROFWEEK FROM start_time)") if iso_year else F.year(st)
    return (stored.where(st.isNotNull())
                  .groupBy(year.cast("int").alias("year"), F.weekofyear(st).cast("int").alias("week"))
                  .agg(F.count_distinct("workout_id").alias("workouts")))


def avg_weekly_workouts(stored: DataFrame) -> DataFrame:
    """Mean of the weekly counts over weeks that had any, to one place."""
    weeks = weekly_workout_counts(stored)
    return weeks.agg(X.round_half_even(F.avg("workouts"), 1).alias("avg_weekly_workouts"))


def daily_avg_duration(ranged: DataFrame) -> DataFrame:
    """Mean set-row duration per UTC start date (a workout weighs by its sets)."""
    return (ranged.where(F.col("start_time").isNotNull())
                  .groupBy(F.to_date("start_time").alias("day"))
                  .agg(F.avg("workout_duration").alias("avg_duration")))


def avg_volume_by(ranged: DataFrame, by: str) -> DataFrame:
    return (ranged.where(F.col(by).isNotNull())
                  .groupBy(by).agg(F.avg("volume").alias("avg_volume")))


def total_volume(col: str = "volume") -> Column:
    """Sum of non-null volumes, 0 when all are null."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def daily_volume(ranged: DataFrame) -> DataFrame:
    return (ranged.where(F.col("start_time").isNotNull())
                  .groupBy(F.to_date("start_time").alias("day"))
                  .agg(total_volume().alias("total_volume")))


def volume_by_type(ranged: DataFrame) -> DataFrame:
    return (ranged.where(F.col("workout_type").isNotNull())
                  .groupBy("workout_type").agg(total_volume().alias("total_volume")))


def volume_share_by_type(ranged: DataFrame) -> DataFrame:
    """Each type's share of the total volume; null shares when the total is 0.

    The total is a scalar subquery over the per-type rows (at most six).
    """
    per_type = volume_by_type(ranged)
    grand = per_type.agg(F.sum("total_volume")).scalar()
    share = F.when(grand == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("total_volume"), grand))
    return per_type.withColumn("share", share)


def top_exercises(ranged: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k exercises with most set rows; ties by title in code point order."""
    counts = (ranged.where(F.col("exercise_title").isNotNull())
                    .groupBy("exercise_title").agg(F.count(F.lit(1)).alias("sets")))
    rank = F.row_number().over(Window.orderBy(F.col("sets").desc(), F.col("exercise_title")))
    return (counts.orderBy(F.col("sets").desc(), F.col("exercise_title")).limit(k)
                  .withColumn("rank", rank.cast("int")))


def top_exercise_rows(ranged: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rows of the top-k exercises (semi join against at most k titles)."""
    top = top_exercises(ranged, k).select("exercise_title")
    return ranged.join(F.broadcast(top), "exercise_title", "left_semi").select(*ranged.columns)


def weight_trend(rows: DataFrame) -> DataFrame:
    """Least-squares line of weight on days since the exercise's first start.

    Built-in regression aggregates keep one small buffer per exercise and
    merge partial buffers, so a hot exercise is never gathered into one task.
    r2 is 1 when the weight is constant and time is not; slope, intercept and
    r2 are null when time takes a single value.
    """
    rows = rows.where(F.col("start_time").isNotNull() & F.col("set_weight_lbs").isNotNull())
    first = rows.groupBy("exercise_title").agg(F.min("start_time").alias("_t0"))
    x = (F.timestamp_diff("MICROSECOND", F.col("_t0"), F.col("start_time")).cast("double")
         / F.lit(86_400_000_000.0))
    y = F.col("set_weight_lbs")
    fit = (rows.join(first, "exercise_title")
               .withColumn("_x", x)
               .groupBy("exercise_title")
               .agg(F.regr_slope(y, F.col("_x")).alias("slope"),
                    F.regr_intercept(y, F.col("_x")).alias("intercept"),
                    F.regr_r2(y, F.col("_x")).alias("r2"),
                    F.regr_sxx(y, F.col("_x")).alias("_sxx"),
                    F.regr_syy(y, F.col("_x")).alias("_syy"),
                    F.count(F.lit(1)).alias("n")))
    single_x = F.coalesce(F.col("_sxx"), F.lit(0.0)) == 0
    return fit.select(
        "exercise_title",
        F.when(single_x, None).otherwise(F.col("slope")).alias("slope"),
        F.when(single_x, None).otherwise(F.col("intercept")).alias("intercept"),
        F.when(single_x, None).when(F.col("_syy") == 0, F.lit(1.0))
         .otherwise(F.col("r2")).alias("r2"),
        F.col("n").cast("bigint"))


def duration_histogram(ranged: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows per equal-width duration bin between the least and greatest duration.

    lo and hi are scalar subqueries; the maximum falls in the last bin and a
    single distinct duration puts every row in bin 1.
    """
    d = F.col("workout_duration")
    rows = ranged.where(d.isNotNull())
    bounds = rows.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(d - lo, width)) + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counts = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    lower = lo + (F.col("bin") - 1) * width
    return counts.select("bin", lower.alias("lower"), (lower + width).alias("upper"), "rows")
