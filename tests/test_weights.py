"""Weight distributions and personal records on small invented rows."""

from __future__ import annotations

import datetime as dt

from liftlog import schemas
from liftlog.operators import weights as W


def test_typo_weight_stands_out(spark):
    rows = [("w", "Push", None, None, 0, "Bench", "", i, w, 5) for i, w in enumerate([100.0, 100.0, 110.0, 1000.0, None, float("nan")])]
    rows.append(("w", "Push", None, None, 0, "Plank", "", 0, None, 5))
    found = W.weight_distribution(spark.createDataFrame(rows, schemas.SET_LOG)).orderBy("set_weight_lbs").collect()
    assert [(r.set_weight_lbs, r.rows, r.share, r.cumulative_share) for r in found] == [
        (100.0, 2, 0.5, 0.5), (110.0, 1, 0.25, 0.75), (1000.0, 1, 0.25, 1.0)]


def test_records_exceed_every_earlier_start(spark):
    def row(workout, day, weight, reps):
        start = day and dt.datetime(2025, 1, 30) + dt.timedelta(days=day)
        return (workout, start, None, 0, "Bench", "", 0, weight, reps, "Push", None, None, 0.0)

    stored = spark.createDataFrame([
        row("a", 1, 100.0, None), row("a", 1, 100.0, 5), row("a", 1, 90.0, 9),
        row("b", 2, 90.0, 5), row("c", 3, 100.0, 5),
        row("d", 40, 105.0, None), row("e", 40, 104.0, 3), row("f", 41, 105.0, 3),
        row("g", None, 300.0, 1), row("h", 50, float("nan"), 1)], schemas.STORED)
    found = W.personal_records(stored).orderBy("workout_id").collect()
    assert [(r.workout_id, r.best_weight, r.previous_best, r.reps) for r in found] == [
        ("a", 100.0, None, 5), ("d", 105.0, 100.0, None), ("e", 104.0, 100.0, 3)]
