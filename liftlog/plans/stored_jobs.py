"""Jobs that validate, count and back up the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.operators import cleaning as C
from liftlog.operators import weights as W
from liftlog.session import ensure_session_defaults, new_workspace
from liftlog.sources import csv_backup, store, tables


def stored_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored table (0 when empty)."""
    ensure_session_defaults(spark)
    return tables.read_stored_sets(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


def stored_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one stored row, or with a null part."""
    ensure_session_defaults(spark)
    return store.key_violations(tables.read_stored_sets(spark, folder))


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows that lose their stored key to another row of the same batch."""
    ensure_session_defaults(spark)
    return store.key_collisions(C.clean_sets(tables.read_set_log(spark, folder)))


def personal_records(spark: SparkSession, folder: str) -> DataFrame:
    """Workouts in which an exercise was done with more weight than ever before."""
    ensure_session_defaults(spark)
    return W.personal_records(tables.read_stored_sets(spark, folder))


def export_stored_csv(spark: SparkSession, folder: str, backup_root: str | None = None) -> DataFrame:
    """Back up the stored table as a CSV folder and return the rows read back."""
    ensure_session_defaults(spark)
    stored = tables.read_stored_sets(spark, folder)
    root = backup_root or new_workspace(spark, "stored-csv")
    csv_backup.export_csv(stored, root)
    current = csv_backup.latest_backup(spark, root)
    if current is None:
        return spark.createDataFrame([], stored.schema)
    return csv_backup.read_csv_backup(spark, current)
