"""Working tables in the shared folder.

A written table cuts the lineage of a long job, survives lost executors and
has a size that Spark knows when it plans the next join.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from liftlog.session import new_workspace

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = 8 << 20


def bounded_batches(spark: SparkSession) -> None:
    """Bound what Python workers get at once by bytes, since a text may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _return_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):  # glibc keeps what it could not cut off the end of its heap
        libc.malloc_trim(0)


def returning_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a Python worker return what a task has freed to the system.

    Workers outlive their tasks. Without this, each keeps the memory of the
    largest task it ever had, beside all that the executor itself needs.
    """
    @wraps(work)
    def task(batches: Iterator) -> Iterator:
        try:
            yield from work(batches)
        finally:
            _return_freed_memory()

    return task


@contextmanager
def released_shuffles(spark: SparkSession):
    """Let Spark delete a query's shuffle files as soon as its result is written."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared working folder and read it back."""
    spark = df.sparkSession
    bounded_batches(spark)
    path = new_workspace(spark, purpose)
    with released_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
