"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive lines are hashed. Of windows that occur again anywhere,
the first occurrence stays and the lines that the later ones cover go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlog.llm.staging import staged

WINDOW = 3
# A line takes the blank lines after it along.
LINE_BREAK = r"\n(?=[^\S\n]*\S)"
BLANKS = " \t\r\n"


def _windows(lines: Column) -> Column:
    """Two hashes of each window of lines."""
    hashed = lambda i, seed: F.xxhash64(F.lit(seed), *[F.get(lines, i + k) for k in range(WINDOW)])
    starts = F.sequence(F.lit(0), F.size(lines) - WINDOW)
    return F.when(F.size(lines) >= WINDOW, F.transform(starts, lambda i: F.struct(hashed(i, 0).alias("h0"), hashed(i, 1).alias("h1"))))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``documents`` (doc_id, text and any more columns).

    The first occurrence of a window is that with the smallest doc_id, then the
    earliest in its text. Texts of fewer than three lines, null texts and rows
    without a doc_id stay as they are. Rows that share a doc_id count as one
    document and lose the same line numbers. Adds n_lines and n_removed.
    """
    lines = F.split("text", LINE_BREAK)
    bare = F.transform(lines, lambda x: F.trim(x, F.lit(BLANKS)))
    found = (documents.where("doc_id is not null").select("doc_id", bare.alias("_lines"))
             .select("doc_id", F.posexplode(_windows(F.col("_lines"))).alias("line", "hash")))
    windows = staged(found.select("doc_id", "line", "hash.h0", "hash.h1"), "line-windows")
    first = windows.groupBy("h0", "h1").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, ["h0", "h1"]).where(F.struct("doc_id", "line") > F.col("first"))
    lines_of = lambda start: F.sequence(start, start + (WINDOW - 1))
    covered = later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.transform(F.collect_set("line"), lines_of))).alias("_covered"))
    rows = documents.drop("n_lines", "n_removed").join(staged(covered, "covered-lines"), "doc_id", "left").withColumn("_lines", lines)
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_covered")
    kept = F.concat_ws("\n", F.transform(left, lambda i: F.get("_lines", i)))
    rows = rows.withColumn("text", F.when(F.col("_covered").isNull(), F.col("text")).otherwise(kept))
    rows = rows.withColumns({"n_lines": F.coalesce(F.when(F.col("_lines").isNotNull(), F.size("_lines")), F.lit(0)),
                             "n_removed": F.coalesce(F.when(F.col("_covered").isNotNull(), F.size("_covered")), F.lit(0))})
    return rows.select(*[c for c in documents.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
