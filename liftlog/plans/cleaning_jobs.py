"""Jobs over the raw set log: imputation, typing, times, fences and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.operators import cleaning as C
from liftlog.operators import restate
from liftlog.operators import weights as W
from liftlog.session import ensure_session_defaults, new_workspace
from liftlog.sources import tables


def _set_log(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session_defaults(spark)
    return tables.read_set_log(spark, folder)


def imputed_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Set rows with missing weights filled by exercise mean; unweighted exercises dropped."""
    return C.impute_weights(_set_log(spark, folder))


def unweighted_exercises(spark: SparkSession, folder: str) -> DataFrame:
    """Exercises that never carry a weight, with the rows and workouts cleaning drops."""
    return C.unweighted_exercises(_set_log(spark, folder))


def workout_type_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct workout title with its workout type and row count."""
    return C.workout_type_by_title(_set_log(spark, folder))


def workout_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per workout time text pair: UTC start, end and duration in minutes."""
    return C.workout_durations(_set_log(spark, folder))


def wall_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Set rows with times parsed as written, dropping rows that fail to parse."""
    return C.wall_clock_times(_set_log(spark, folder))


def exercise_weight_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Per exercise: quartiles after filling, fences and rows kept."""
    return C.fence_report(_set_log(spark, folder))


def weight_outliers(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows cleaning removes as weight outliers, written to a quarantine table.

    The quarantine table lands under the checkpoint root unless a path is
    given; the returned DataFrame reads it back.
    """
    out = C.weight_outliers(_set_log(spark, folder))
    path = quarantine_path or new_workspace(spark, "weight-outliers")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def weight_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Per-exercise z-scores of the weights that survive the fences."""
    return C.weight_zscores(_set_log(spark, folder))


def clean_set_log(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The cleaned set rows, written as a parquet table and read back."""
    out = C.clean_sets(_set_log(spark, folder))
    path = output_path or new_workspace(spark, "clean-sets")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def type_volume_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Total rounded volume per workout type, straight from the raw set log."""
    clean = C.clean_sets(_set_log(spark, folder))
    return (clean.groupBy("workout_type")
                 .agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume")))


def weight_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (exercise, weight value) of the raw set log; NaN reads as null.

    Every per-exercise statistic of cleaning is computed from this table.
    """
    return (C.weight_histogram(_set_log(spark, folder))
             .withColumnRenamed("weight", "set_weight_lbs")
             .withColumnRenamed("n", "rows"))


def exercise_weight_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per exercise, how often each weight was logged, for spotting typo weights."""
    return W.weight_distribution(_set_log(spark, folder))


def typo_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sets whose weight was typed ten times too high or too low, with the likely weight."""
    return W.typo_weights(_set_log(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What a load of the set log makes of every logged set, and why."""
    return restate.load_audit(_set_log(spark, folder), tables.read_stored_sets(spark, folder))
