"""Exploration jobs over the raw set log and its weight-filled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.operators import cleaning as C
from liftlog.operators import profiling as Q
from liftlog.session import ensure_session_defaults
from liftlog.sources import tables


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session_defaults(spark)
    return tables.read_set_log(spark, folder)


def _imputed(spark: SparkSession, folder: str) -> DataFrame:
    return C.impute_weights(_raw(spark, folder), flag=None)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return Q.describe_numeric(_raw(spark, folder))


def null_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Null percentages of the raw rows (non-zero only), after filling, after dropping."""
    raw = _raw(spark, folder)
    filled = C.impute_weights(raw, flag=None, drop_unweighted=False)
    dropped = C.impute_weights(raw, flag=None)
    return (Q.null_percentages(raw, "raw", only_nonzero=True)
             .unionByName(Q.null_percentages(filled, "imputed"))
             .unionByName(Q.null_percentages(dropped, "dropped")))


def mean_weight_by_exercise(spark: SparkSession, folder: str) -> DataFrame:
    return Q.mean_weight_by_exercise(_raw(spark, folder))


def avg_reps_top_exercises(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return Q.avg_reps_top_exercises(_imputed(spark, folder), k)


def avg_volume_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return Q.avg_volume_by_title(_imputed(spark, folder))


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.type_counts(_imputed(spark, folder))


def preview_sets(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return Q.preview(_raw(spark, folder), n)


def notebook_daily_duration(spark: SparkSession, folder: str) -> DataFrame:
    return Q.daily_duration(_imputed(spark, folder))


def approx_weight_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_quartiles(_imputed(spark, folder))


def approx_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_outlier_filter(C.impute_weights(_raw(spark, folder)))
