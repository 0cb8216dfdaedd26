"""Dashboard jobs over the stored table.

``as_of`` is the date the dashboard is viewed. Its default is the day after
the latest stored start, i.e. the morning after the newest logged workout,
so the figures are reproducible from the table alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.operators import reports as R
from liftlog.operators import rollup
from liftlog.session import ensure_session_defaults, new_workspace
from liftlog.sources import tables


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session_defaults(spark)
    return tables.read_stored_sets(spark, folder)


def default_as_of(stored: DataFrame) -> Column:
    """The day after the latest stored start, as a scalar subquery."""
    return stored.agg(F.date_add(F.to_date(F.max("start_time")), 1)).scalar()


def _ranged(spark, folder, start_date=None, end_date=None) -> DataFrame:
    return R.filter_date_range(_stored(spark, folder), start_date, end_date)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest stored start dates, the default date range."""
    return R.date_bounds(_stored(spark, folder))


def ranged_sets(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Stored rows in the date range; the end date counts only at midnight."""
    return _ranged(spark, folder, start_date, end_date)


def latest_workout(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_workout(_stored(spark, folder))


def latest_workout_detail(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_workout_detail(_stored(spark, folder))


def latest_workout_sets_numbered(spark: SparkSession, folder: str) -> DataFrame:
    return R.number_sets(R.latest_workout_detail(_stored(spark, folder)))


def latest_workout_local_time(spark: SparkSession, folder: str,
                              tz: str = "America/New_York") -> DataFrame:
    return R.latest_workout_local_time(_stored(spark, folder), tz)


def period_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    stored = _stored(spark, folder)
    return R.period_counts(stored, as_of if as_of is not None else default_as_of(stored))


def period_delta(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    stored = _stored(spark, folder)
    return R.period_delta(stored, as_of if as_of is not None else default_as_of(stored))


def weekly_workout_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekly_workout_counts(_stored(spark, folder))


def avg_weekly_workouts(spark: SparkSession, folder: str) -> DataFrame:
    return R.avg_weekly_workouts(_stored(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Header figures: reported total workouts, 30-day count and label, weekly mean."""
    stored = _stored(spark, folder)
    totals = tables.read_workout_totals(spark, folder)
    latest_total = (totals.where(F.col("status") == 200)
                          .agg(F.max_by("workout_count", F.struct("fetched_at", "fetch_id")))
                          .scalar())
    delta = R.period_delta(stored, as_of if as_of is not None else default_as_of(stored))
    weekly = R.avg_weekly_workouts(stored).select("avg_weekly_workouts").scalar()
    return delta.select(F.coalesce(latest_total, F.lit(0)).cast("int").alias("total_workouts"),
                        "past_month", "prev_month", "delta_label",
                        weekly.alias("avg_weekly_workouts"))


def daily_avg_duration(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_avg_duration(_ranged(spark, folder))


def avg_volume_by_exercise(spark: SparkSession, folder: str) -> DataFrame:
    return R.avg_volume_by(_ranged(spark, folder), "exercise_title")


def avg_volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.avg_volume_by(_ranged(spark, folder), "workout_type")


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_volume(_ranged(spark, folder))


def volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.volume_by_type(_ranged(spark, folder))


def volume_share_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.volume_share_by_type(_ranged(spark, folder))


def top_exercises(spark: SparkSession, folder: str, k: int = R.DEFAULT_TOP_K) -> DataFrame:
    return R.top_exercises(_ranged(spark, folder), k)


def top_exercise_progression(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_exercise_rows(_ranged(spark, folder), R.DEFAULT_TOP_K)


def weight_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.weight_trend(R.top_exercise_rows(_ranged(spark, folder), R.DEFAULT_TOP_K))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.duration_histogram(_ranged(spark, folder))


def _summary(spark: SparkSession, summary: DataFrame, purpose: str) -> DataFrame:
    """Write a summary of the stored table and read it back."""
    path = new_workspace(spark, purpose)
    summary.write.parquet(path)
    return spark.read.schema(summary.schema).parquet(path)


def dashboard_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sums per start date, workout type and exercise, from which the reports of any date range follow."""
    return _summary(spark, rollup.dashboard_rollup(_stored(spark, folder)), "dashboard-rollup")


def workout_count_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Workout starts summed so that the distinct workouts of any date range follow."""
    return _summary(spark, rollup.workout_count_rollup(_stored(spark, folder)), "workout-counts")
