"""The stored table laid out by start month.

A report on a date range reads the folders of its months only. A load appends
files to the months of its rows, however old, and leaves all others alone.
Rows without a start time share one folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog import schemas
from liftlog.operators import reports as R
from liftlog.session import new_workspace
from liftlog.sources import store

MONTH = "start_month"
SCHEMA = T.StructType([*schemas.STORED.fields, T.StructField(MONTH, T.DateType())])


def _append(rows: DataFrame, path: str) -> None:
    # Rows of a month go to as few files as their size allows; a large month is split.
    (rows.select(*schemas.STORED_COLUMNS, F.trunc("start_time", "month").alias(MONTH))
         .hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(path))


def create_table(rows: DataFrame, path: str) -> None:
    """Write stored rows as a new table laid out by month."""
    if store.path_exists(rows.sparkSession, path):
        raise FileExistsError(path)
    _append(rows, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def read_range(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows from ``start`` to midnight of ``end``, read from the months between."""
    months = F.col(MONTH).between(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)))
    return R.filter_date_range(read_table(spark, path).where(months), start, end)


def append_unseen(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Append the rows whose key no month holds yet, and return them.

    The key is checked against the whole table, so a workout that was moved to
    another month is not stored twice. New rows are written aside first: a load
    that failed halfway finds what it had appended and adds the rest.
    """
    new = store.unseen_rows(batch.select(*schemas.STORED_COLUMNS), read_table(spark, path))
    aside = new_workspace(spark, "new-sets")
    new.write.parquet(aside)
    new = spark.read.schema(schemas.STORED).parquet(aside)
    _append(new, path)
    return new
