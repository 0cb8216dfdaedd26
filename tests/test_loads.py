"""Idempotent loads into the stored table and CSV backups."""

from __future__ import annotations

import datetime as dt

from liftlog import schemas
from liftlog.sources import csv_backup


def stored_row(w, ex, si, ei, weight):
    t = dt.datetime(2025, 1, 1, 10)
    return (w, t, t, ei, ex, "", si, weight, 5, "Push", weight * 5, 0.0, 0.0)


def test_csv_round_trip(spark, scratch_dir):
    t = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    # Invented rows with awkward text for the round trip.
    rows = [("w,1", t, None, 0, 'quote "x"\nnew\tline', "", 0, 0.1 + 0.2, None, "Push", None, 1e-300, -0.0),
            ("  w2 ", None, t, 1, "ünï €", None, 1, 123456789.123456789, 3, "Other", 2.5, None, 0.0),
            ("\r\n", t, t, 2, "", "  ", 2, 1.0, 4, "", 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, schemas.STORED)
    root = f"{scratch_dir}/backups"
    assert csv_backup.export_csv(df.limit(0), root) is None
    assert csv_backup.latest_backup(spark, root) is None
    first = csv_backup.export_csv(df, root)
    back = csv_backup.read_csv_backup(spark, first)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0
    newer = csv_backup.export_csv(df.limit(1), root)
    assert csv_backup.latest_backup(spark, root) == newer
    assert csv_backup.export_csv(df.limit(0), root) is None
    assert csv_backup.latest_backup(spark, root) == newer
