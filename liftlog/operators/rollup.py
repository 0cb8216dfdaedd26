"""Summaries of the stored table from which date-range reports are computed.

The dashboard asks for many ranges of the same table. Both summaries are made
once per load and hold sums that add up over any range, so a report reads a few
rows a day instead of all sets. A date range ends with midnight of its last
day; rows that start exactly at midnight are therefore kept apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions import expressions as X
from liftlog.operators import reports as R


def _slot() -> list[Column]:
    """The start date, and whether the start is exactly midnight."""
    midnight = F.to_date("start_time").cast("timestamp_ntz")
    return [F.to_date("start_time").alias("start_date"), (F.col("start_time") == midnight).alias("at_midnight")]


def dashboard_rollup(stored: DataFrame) -> DataFrame:
    """Sets, volume and duration per start date, workout type and exercise.

    Volumes and durations come as sums with the number of known values (neither
    null nor NaN), so that means over any range follow.
    """
    def known(column: str, name: str) -> list[Column]:
        value = X.missing_to_null(column)
        return [F.coalesce(F.sum(value), F.lit(0.0)).alias(f"total_{name}"), F.count(value).alias(f"{name}_sets")]

    return (stored.where(F.col("start_time").isNotNull())
            .groupBy(*_slot(), "workout_type", "exercise_title")
            .agg(F.count(F.lit(1)).alias("sets"), *known("volume", "volume"), *known("workout_duration", "duration")))


def rollup_range(rollup: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of a summary that make up the range from ``start`` to midnight of ``end``."""
    day = F.col("start_date")
    return rollup.where((day >= F.lit(start)) & ((day < F.lit(end)) | ((day == F.lit(end)) & F.col("at_midnight"))))


def _mean(name: str) -> Column:
    return F.try_divide(F.sum(f"total_{name}"), F.sum(f"{name}_sets"))


def daily_volume(ranged: DataFrame) -> DataFrame:
    """Total volume per start date, from rollup rows."""
    return ranged.groupBy(F.col("start_date").alias("day")).agg(F.sum("total_volume").alias("total_volume"))


def daily_avg_duration(ranged: DataFrame) -> DataFrame:
    """Mean duration over the sets of each start date, from rollup rows."""
    return ranged.groupBy(F.col("start_date").alias("day")).agg(_mean("duration").alias("avg_duration"))


def avg_volume_by(ranged: DataFrame, by: str) -> DataFrame:
    """Mean volume of a set per workout type or exercise, from rollup rows."""
    return ranged.where(F.col(by).isNotNull()).groupBy(by).agg(_mean("volume").alias("avg_volume"))


def volume_share_by_type(ranged: DataFrame) -> DataFrame:
    """Total volume and share per workout type, from rollup rows."""
    return R.volume_share_by_type(ranged.select("workout_type", F.col("total_volume").alias("volume")))


def top_exercises(ranged: DataFrame, k: int = R.DEFAULT_TOP_K) -> DataFrame:
    """The k exercises with most sets, ties by title, from rollup rows."""
    counts = ranged.where(F.col("exercise_title").isNotNull()).groupBy("exercise_title").agg(F.sum("sets").alias("sets"))
    order = [F.col("sets").desc(), F.col("exercise_title")]
    return counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def workout_count_rollup(stored: DataFrame) -> DataFrame:
    """Workouts per slot (start date, at midnight or later) and the slot they started in before.

    A workout whose rows differ in start_time has several slots. It belongs to a
    range once if it is counted only in its first slot there, the one whose
    previous slot is null or lies before the range.
    """
    slots = stored.where(F.col("start_time").isNotNull() & F.col("workout_id").isNotNull()).select("workout_id", *_slot()).distinct()
    # On one date the midnight slot comes first.
    earlier = Window.partitionBy("workout_id").orderBy("start_date", F.col("at_midnight").desc())
    rows = slots.select("start_date", "at_midnight", F.lag("start_date").over(earlier).alias("previous_date"),
                        F.lag("at_midnight").over(earlier).alias("previous_at_midnight"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("workouts"))


def distinct_workouts(counts: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Distinct workouts from ``start`` to midnight of ``end``, or without end, as a sum over the count rollup."""
    within = counts.where(F.col("start_date") >= F.lit(start)) if end is None else rollup_range(counts, start, end)
    first = F.col("previous_date").isNull() | (F.col("previous_date") < F.lit(start))
    return within.where(first).agg(F.coalesce(F.sum("workouts"), F.lit(0)).alias("workouts"))


def period_counts(counts: DataFrame, as_of: dt.date, days: int = R.PERIOD_DAYS) -> DataFrame:
    """Workouts started since as_of − days, and in the period before it, from the count rollup."""
    cut, before = as_of - dt.timedelta(days), as_of - dt.timedelta(2 * days)
    past, previous = distinct_workouts(counts, cut), distinct_workouts(counts, before, cut)
    return past.select(F.col("workouts").alias("past_month"), previous.scalar().alias("prev_month"))
