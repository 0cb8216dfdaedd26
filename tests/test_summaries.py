"""Summaries, month partitions and restated tables against the plain reports and worked examples."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from liftlog import schemas
from liftlog.operators import reports as R
from liftlog.operators import restate, rollup
from liftlog.sources import monthly, tables, versioned
from tests.compare import mismatches


def _close(got, expected):
    assert not mismatches(got.select(*expected.columns), expected.toPandas())


def _ranges(stored, count):
    first, last = R.date_bounds(stored).first()
    rng, days = random.Random(count), (last - first).days
    yield first, last
    for _ in range(count):
        a, b = sorted(rng.randrange(days + 1) for _ in range(2))
        yield first + dt.timedelta(a), first + dt.timedelta(b)


def test_reports_of_any_range_follow_from_the_rollup(spark, odd_dir):
    stored = tables.read_stored_sets(spark, odd_dir)
    summary = rollup.dashboard_rollup(stored).cache()
    for start, end in _ranges(stored, 2):
        rows, sums = R.filter_date_range(stored, start, end), rollup.rollup_range(summary, start, end)
        _close(rollup.daily_volume(sums), R.daily_volume(rows))
        _close(rollup.daily_avg_duration(sums), R.daily_avg_duration(rows))
        _close(rollup.avg_volume_by(sums, "exercise_title"), R.avg_volume_by(rows, "exercise_title"))
        _close(rollup.avg_volume_by(sums, "workout_type"), R.avg_volume_by(rows, "workout_type"))
        _close(rollup.volume_share_by_type(sums), R.volume_share_by_type(rows))
        _close(rollup.top_exercises(sums, 7), R.top_exercises(rows, 7))


def test_distinct_workouts_of_any_range_are_a_sum(spark, odd_dir):
    stored = tables.read_stored_sets(spark, odd_dir)
    counts = rollup.workout_count_rollup(stored).cache()
    for start, end in _ranges(stored, 6):
        expected = R.filter_date_range(stored, start, end).agg(F.count_distinct("workout_id")).first()[0]
        assert rollup.distinct_workouts(counts, start, end).first()[0] == expected
        assert rollup.period_counts(counts, end).first() == R.period_counts(stored, end).first()


def test_a_workout_with_several_starts(spark):
    # Made-up starts of one workout: midnight and two later times on 1 May, and 3 May.
    starts = [dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 1, 9), dt.datetime(2026, 5, 1, 10), dt.datetime(2026, 5, 3, 10)]
    rows = spark.createDataFrame([("w", s) for s in starts], "workout_id string, start_time timestamp_ntz")
    first, third = dt.date(2026, 5, 1), dt.date(2026, 5, 3)
    assert sorted(map(tuple, rollup.workout_count_rollup(rows).collect()), key=repr) == sorted(
        [(first, True, None, None, 1), (first, False, first, True, 1), (third, False, first, False, 1)], key=repr)


def _stored(spark, rows):
    """Stored rows made up from (workout, start, weight)."""
    full = [(w, s, s, 0, "Squat", None, 0, kg, 5, "Lower", kg * 5, 60.0, 0.0) for w, s, kg in rows]
    return spark.createDataFrame(full, schemas.STORED)


def test_months_are_pruned_and_late_rows_land_in_their_own(spark, scratch_dir):
    path, day = f"{scratch_dir}/monthly", lambda m, d=5: dt.datetime(2026, m, d, 8)
    monthly.create_table(_stored(spark, [("a", day(1), 100.0), ("b", day(3), 100.0), ("c", None, 100.0)]), path)
    files = lambda: {r[0] for r in monthly.read_table(spark, path).select("_metadata.file_path").distinct().collect()}
    before = files()
    # "a" moved to February and stays as stored; "d" is late; "d" comes twice.
    batch = _stored(spark, [("a", day(2), 90.0), ("d", day(1, 9), 80.0), ("d", day(1, 9), 80.0)])
    assert [r.workout_id for r in monthly.append_unseen(spark, batch, path).collect()] == ["d"]
    assert monthly.append_unseen(spark, batch, path).count() == 0
    assert before <= files() and all("start_month=2026-01-01" in f for f in files() - before)
    table = {r.workout_id: (r.start_month, r.set_weight_lbs) for r in monthly.read_table(spark, path).collect()}
    assert table == {"a": (dt.date(2026, 1, 1), 100.0), "b": (dt.date(2026, 3, 1), 100.0), "c": (None, 100.0), "d": (dt.date(2026, 1, 1), 80.0)}
    ranged = monthly.read_range(spark, path, dt.date(2026, 1, 2), dt.date(2026, 1, 31))
    assert {r[0].split("start_month=")[1][:7] for r in ranged.select("_metadata.file_path").collect()} == {"2026-01"}
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_month" in plan


def test_old_version_stays_until_the_switch(spark, scratch_dir):
    old, new = _stored(spark, [("a", None, 1.0)]), _stored(spark, [("a", None, 1.0 + 1e-12), ("b", None, 2.0)])
    versioned.switch_to(spark, scratch_dir, versioned.write_version(old, scratch_dir), None)
    path, name = versioned.current_version(spark, scratch_dir), versioned.write_version(new, scratch_dir)
    assert versioned.read_current(spark, scratch_dir, schemas.STORED).count() == 1  # written, but not in use
    other = versioned.write_version(old, scratch_dir)
    versioned.switch_to(spark, scratch_dir, name, path)
    assert versioned.read_current(spark, scratch_dir, schemas.STORED).count() == 2
    with pytest.raises(RuntimeError):
        versioned.switch_to(spark, scratch_dir, other, path)  # it replaces a version that is gone
    changes = {r.workout_id: r.change for r in restate.table_changes(old, new).collect()}
    assert changes == {"a": "unchanged", "b": "added"}
