"""Comparing all members of a group with each other, however large the group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt_in_blocks(rows: DataFrame, sizes: DataFrame, group: list[str], member: Column, limit: int) -> DataFrame:
    """Deal the rows of each group to cells, of which each holds about two times ``limit`` at most.

    ``sizes`` gives the columns of ``group`` and its ``size``. Members fall into blocks by a
    hash, and every two blocks meet in one cell (low, high); ``block`` is the
    row's own. A group within the limit has the single cell (0, 0).
    """
    blocks = sizes.select(*group, F.ceil(F.col("size") / limit).cast("int").alias("_blocks"))
    dealt = rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_blocks", "_other")
