"""How often, and how large, rows move in loads, histories and backups of the stored table."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from liftlog import schemas
from liftlog.operators import restate
from liftlog.sources import csv_backup


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def stored(spark, *keys):
    t = dt.datetime(2025, 1, 1, 10)
    rows = [(w, t, t, place, exercise, "", number, weight, 5, "Push", weight * 5, 0.0, 0.0) for w, exercise, number, place, weight in keys]
    return spark.createDataFrame(rows, schemas.STORED)


def test_restating_moves_both_tables_once(spark):
    old = stored(spark, ("w1", "Bench", 0, 0, 1.0), ("w1", "Bench", 1, 0, 2.0), ("w2", "Bench", 0, 0, 3.0))
    new = stored(spark, ("w1", "Bench", 0, 0, 1.0), ("w1", "Bench", 1, 0, 5.0), ("w3", "Bench", 0, 0, 4.0))
    changes = restate.table_changes(old, new)
    assert plan(changes).count("Exchange") == 1
    assert sorted((r.workout_id, r.set_index, r.set_weight_lbs, r.change) for r in changes.collect()) == [
        ("w1", 0, 1.0, "unchanged"), ("w1", 1, 5.0, "changed"), ("w2", 0, 3.0, "removed"), ("w3", 0, 4.0, "added")]


def test_backup_files_stay_small(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv_backup, "_ROWS_PER_FILE", 2)
    rows = stored(spark, *[("w1", "Bench", i, 0, 1.0) for i in range(5)]).coalesce(1)
    folder = csv_backup.export_csv(rows, scratch_dir)
    assert len(list(Path(folder).glob("*.csv"))) == 3
    assert csv_backup.read_csv_backup(spark, folder).exceptAll(rows).count() == 0
