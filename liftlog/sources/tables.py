"""Read the library's tables by folder and name with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from liftlog import schemas


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``, the layout of a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet with a declared schema, so types never come from the data."""
    return spark.read.schema(schema).parquet(path)


def read_set_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "set_log"), schemas.SET_LOG)


def read_stored_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "stored_sets"), schemas.STORED)


def read_workout_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "workout_pages"), schemas.WORKOUT_PAGES)


def read_workout_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "workout_totals"), schemas.WORKOUT_TOTALS)
