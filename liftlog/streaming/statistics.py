"""Cleaning statistics of every exercise, kept current as runs land.

A run delivers nearly all workouts again, most of them unchanged. For each run
the stream stores only the workouts whose weights differ from their last known
version, with the weights that they replace. Both go into a weight histogram
with signed counts: new weights are added and replaced ones taken back. All
statistics are computed from that histogram, whose size depends on the number
of exercises and distinct weights, not on the number of sets.

All tables are appended to under a new (run, attempt) partition, and readers use
the newest attempt of each run. A run that is processed again reads only what
earlier runs left, so it ends with the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog.functions import expressions as X
from liftlog.operators import cleaning as C
from liftlog.operators import versions as V
from liftlog.sources.store import path_exists
from liftlog.streaming import incremental as I

_SETS = "array<struct<exercise_title:string,weight:double>>"
_PARTITION = f"run_id long, {I.ATTEMPT} string"
CHANGES = f"workout_id string, sets {_SETS}, replaced {_SETS}, {_PARTITION}"
HISTOGRAM = f"exercise_title string, weight double, n long, {_PARTITION}"


@dataclass
class StatisticsPaths:
    """Where the stream keeps its tables, on shared storage."""

    landing: str
    changes: str
    histogram: str
    checkpoint: str


def _earlier(spark: SparkSession, path: str, schema: str, run_id: int) -> DataFrame:
    """What runs before ``run_id`` left in a table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop(I.ATTEMPT)
    return I.newest_attempts(spark.read.schema(schema).parquet(path).where(F.col("run_id") < run_id))


def _weights(exercises: Column) -> Column:
    """Exercise and weight in pounds of every set, in a fixed order."""
    of = lambda e: F.transform(e["sets"], lambda s: F.struct(e["title"].alias("exercise_title"), X.kg_to_lbs(s["weight_kg"]).alias("weight")))
    return F.array_sort(F.flatten(F.transform(exercises, of))).cast(_SETS)


def changed_workouts(run_pages: DataFrame, earlier: DataFrame) -> DataFrame:
    """Workouts of a run that are new or have other weights than in their last version, with both."""
    delivered = V.versions_per_run(run_pages).select(F.col("id").alias("workout_id"), _weights(F.col("exercises")).alias("sets"))
    last = earlier.groupBy("workout_id").agg(F.max_by("sets", "run_id").alias("replaced"))
    return delivered.join(last, "workout_id", "left").where(~F.col("sets").eqNullSafe(F.col("replaced")))


def updated_histogram(histogram: DataFrame, changes: DataFrame) -> DataFrame:
    """The weight histogram after taking back replaced sets and adding new ones."""
    def counted(sets: str, n: int) -> DataFrame:
        return changes.select(F.inline(sets)).groupBy("exercise_title", "weight").agg((n * F.count(F.lit(1))).alias("n"))

    rows = histogram.select("exercise_title", "weight", "n").union(counted("sets", 1)).union(counted("replaced", -1))
    return (rows.where(F.col("exercise_title").isNotNull())
                .groupBy("exercise_title", "weight").agg(F.sum("n").alias("n")).where(F.col("n") != 0))


def _process_run(spark: SparkSession, run_pages: DataFrame, run_id: int, paths: StatisticsPaths) -> None:
    attempt = I._attempt_id()
    run = F.lit(run_id).cast("long").alias("run_id")
    changes = changed_workouts(run_pages, _earlier(spark, paths.changes, CHANGES, run_id))
    I._append_attempt(changes.select("workout_id", "sets", "replaced", run), paths.changes, attempt)
    written = (spark.read.schema(CHANGES).parquet(paths.changes)
                    .where((F.col("run_id") == run_id) & (F.col(I.ATTEMPT) == attempt)))
    before = _earlier(spark, paths.histogram, HISTOGRAM, run_id)
    before = before.where(F.col("run_id") == before.agg(F.max("run_id")).scalar())
    # A row without an exercise marks the run, even if no weight is left.
    mark = spark.range(1).select(F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(0).cast("long"))
    after = updated_histogram(before, written).union(mark)
    I._append_attempt(after.select("*", run), paths.histogram, attempt)


def run_statistics(spark: SparkSession, paths: StatisticsPaths, timeout_s: float | None = None) -> None:
    """Bring the histogram up to the last landed run, then stop."""
    I.follow_runs(spark, paths.landing, paths.checkpoint,
                  lambda pages, run_id: _process_run(spark, pages, run_id, paths), timeout_s)


def histogram_of(spark: SparkSession, paths: StatisticsPaths, run_id: int) -> DataFrame:
    """The weight histogram of all history up to a processed run."""
    rows = I.newest_attempts(spark.read.schema(HISTOGRAM).parquet(paths.histogram).where(F.col("run_id") == run_id))
    return rows.where(F.col("exercise_title").isNotNull()).select("exercise_title", "weight", "n")


def statistics_by_run(spark: SparkSession, paths: StatisticsPaths) -> DataFrame:
    """Cleaning statistics of each exercise with a known weight, after every processed run."""
    rows = I.newest_attempts(spark.read.schema(HISTOGRAM).parquet(paths.histogram)).where(F.col("exercise_title").isNotNull())
    of = F.struct("run_id", "exercise_title").alias("of")
    stats = C.histogram_statistics(rows.select(of, "weight", "n"), "of").where(F.col("fill_weight").isNotNull())
    deviation = F.when(F.col("kept_rows") > 1, F.when(F.col("kept_min") == F.col("kept_max"), F.lit(0.0)).otherwise(F.col("kept_std")))
    return stats.select("of.run_id", "of.exercise_title", F.col("rows").alias("sets"), F.col("fill_weight").alias("mean_weight"),
                        "q1", "q3", "lower_fence", "upper_fence", F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept"),
                        "kept_mean", deviation.alias("kept_deviation"))
