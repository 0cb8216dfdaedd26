"""CSV backups of the stored table that survive a round trip exactly.

A backup is one CSV folder with a header row. Text keeps quotes, commas,
newlines, tabs, edge spaces and any Unicode; doubles keep full precision;
timestamps keep microseconds. Null and the empty string stay apart: null is
written as an unquoted empty field and the empty string as a quoted ``""``,
and the reader's null marker is a character no writer emits.

Each backup is a new generation folder under the backup root, named so that
names sort by time; the newest generation is the current backup and replaces
the previous one for readers. Writing a new generation first and never
deleting leaves the previous backup intact if a write fails. When the table
is empty nothing is written and the current backup stays as it is.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from liftlog import schemas
from liftlog.sources.store import _hadoop_path

_GENERATION_PREFIX = "backup-"
# Marker the reader treats as null; the writer never emits it.
_READ_NULL_MARKER = "\u0000"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A file with line breaks inside fields is read by one task.
_ROWS_PER_FILE = 100_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, backup_root: str) -> str | None:
    """Write ``df`` as a new backup generation; return its folder, or None if empty."""
    if df.isEmpty():
        return None
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    path = f"{backup_root.rstrip('/')}/{_GENERATION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.options(**_COMMON).option("maxRecordsPerFile", _ROWS_PER_FILE).mode("errorifexists").csv(path)
    return path


def latest_backup(spark: SparkSession, backup_root: str) -> str | None:
    """Folder of the newest backup generation under the root, if any."""
    root, fs = _hadoop_path(spark, backup_root)
    if not fs.exists(root):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(root)
             if s.isDirectory() and s.getPath().getName().startswith(_GENERATION_PREFIX)]
    return f"{backup_root.rstrip('/')}/{max(names)}" if names else None


def read_csv_backup(spark: SparkSession, path: str,
                    schema: T.StructType = schemas.STORED) -> DataFrame:
    """Read one backup folder with the declared schema."""
    return (spark.read.schema(schema).options(**_COMMON)
                 .option("multiLine", "true")
                 .option("nullValue", _READ_NULL_MARKER)
                 .option("mode", "FAILFAST")
                 .csv(path))
