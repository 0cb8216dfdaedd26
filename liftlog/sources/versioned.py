"""Tables that are replaced as a whole, in one step.

Every version is a folder of its own. A small marker file, written after the
version is complete, makes it the current one, so a reader sees the old table
or the new one and never a mixture, and a job that fails before leaves the old
one in use. Earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from liftlog.sources.store import _hadoop_path

MARKERS = "versions"


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Marker names, oldest first: a number and the folder it stands for."""
    path, fs = _hadoop_path(spark, f"{root}/{MARKERS}")
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the version in use, if the table exists."""
    names = _versions(spark, root)
    return f"{root}/{names[-1].partition('-')[2]}" if names else None


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The version in use; an empty table if there is none yet."""
    path = current_version(spark, root)
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a version that nobody reads yet, and return its name."""
    name = f"data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/{name}")
    return name


def switch_to(spark: SparkSession, root: str, name: str, replaces: str | None) -> None:
    """Make a written version the current one, if ``replaces`` still is (a path, or None for a new table).

    Of several writers that replace the same version, one succeeds and the
    others fail, since all would create the same marker number.
    """
    names = _versions(spark, root)
    if current_version(spark, root) != replaces:
        raise RuntimeError(f"another version of {root} came first; run the job again")
    number = int(names[-1].partition("-")[0]) + 1 if names else 0
    claim, fs = _hadoop_path(spark, f"{root}/claims/{number:010d}")
    fs.create(claim, False).close()  # fails if it exists
    marker, _ = _hadoop_path(spark, f"{root}/{MARKERS}/{number:010d}-{name}")
    fs.create(marker, False).close()
