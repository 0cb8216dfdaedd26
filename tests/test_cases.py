"""Hand-built cases for the cleaning, typing, time and report rules.

All inputs are small invented rows built in the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from liftlog import schemas
from liftlog.functions import expressions as X
from liftlog.operators import cleaning as C
from liftlog.operators import profiling as Q
from liftlog.operators import reports as R
from liftlog.sources import pages as P


def set_rows(spark, rows):
    """Rows of (workout_id, title, exercise, set_index, weight, reps)."""
    full = [(w, t, "2025-01-01T10:00:00Z", "2025-01-01T11:00:00Z", 0, e, "", i, wt, r)
            for (w, t, e, i, wt, r) in rows]
    return spark.createDataFrame(full, schemas.SET_LOG)


def test_cleaning_example(spark):
    rows = ([("w1", "Push", "Bench", i, wt, 10) for i, wt in enumerate([100.0, 110.0, 120.0, None, 500.0])]
            + [("w2", "Pull", "Row", i, wt, 8) for i, wt in enumerate([50.0, 50.0, 50.0, 50.0, 55.0])]
            + [("w3", "Legs", "Curl", 0, 30.0, None)]
            + [("w4", "Core", "Plank", i, None, None) for i in range(2)])
    out = C.clean_sets(set_rows(spark, rows)).orderBy("exercise_title", "set_index").collect()
    bench = [r for r in out if r.exercise_title == "Bench"]
    assert [r.set_weight_lbs for r in bench] == [100.0, 110.0, 120.0, 207.5]
    assert [r.volume for r in bench] == [1000.0, 1100.0, 1200.0, 2075.0]
    assert [r.weight_score for r in bench] == [-0.70, -0.49, -0.29, 1.48]
    row = [r for r in out if r.exercise_title == "Row"]
    assert [r.set_weight_lbs for r in row] == [50.0] * 4
    assert all(r.weight_score == 0.0 for r in row)
    curl = [r for r in out if r.exercise_title == "Curl"]
    assert len(curl) == 1 and curl[0].volume is None and curl[0].weight_score == 0.0
    assert not [r for r in out if r.exercise_title == "Plank"]
    assert all(r.workout_duration == 60.0 for r in out)


def test_nan_weight_is_filled(spark):
    rows = [("w1", "x", "Bench", 0, 100.0, 5), ("w1", "x", "Bench", 1, float("nan"), 5),
            ("w1", "x", "Bench", 2, 200.0, 5)]
    out = C.impute_weights(set_rows(spark, rows)).orderBy("set_index").collect()
    assert [r.set_weight_lbs for r in out] == [100.0, 150.0, 200.0]
    assert [r.imputed for r in out] == [False, True, False]


def test_zero_weight_counts_as_known(spark):
    rows = [("w1", "x", "Dip", 0, 0.0, 5), ("w1", "x", "Dip", 1, None, 5)]
    out = C.impute_weights(set_rows(spark, rows)).collect()
    assert sorted(r.set_weight_lbs for r in out) == [0.0, 0.0]


@pytest.mark.parametrize("title,expected", [
    ("Leg Day", "Lower"), ("Upper + Lower", "Lower"), ("Pull and legs", "Lower"),
    ("College gym", "Lower"), ("UPPER push", "Upper"), ("Push/Pull", "Pull"),
    ("Full push", "Push"), ("full body", "Full Body"), ("Cardio", "Other"), ("", "Other"),
    (None, "Other"), ("Ganzkörper", "Other"), ("PULL DAY 💪", "Pull"),
])
def test_workout_type_rules(spark, title, expected):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(X.classify_title("t")).first()[0] == expected


def test_time_parsing(spark):
    df = spark.createDataFrame([("2025-09-12T10:00:00-04:00",), ("junk",), ("2023-02-29T10:00:00Z",),
                                ("2025-09-12T10:00:00Z",)], "t string")
    out = df.select(X.parse_utc("t").alias("u"), X.parse_wall_clock("t").alias("w")).collect()
    assert out[0].u == dt.datetime(2025, 9, 12, 14) and out[0].w == dt.datetime(2025, 9, 12, 10)
    assert out[1].u is None and out[1].w is None
    assert out[2].u is None
    assert out[3].u == dt.datetime(2025, 9, 12, 10)


def test_kg_to_lbs_rounds_like_numpy(spark):
    df = spark.createDataFrame([(45.0,), (0.0,), (None,)], "kg double")
    assert [r[0] for r in df.select(X.kg_to_lbs("kg")).collect()] == [99.22, 0.0, None]


def test_round_half_even_clears_negative_zero(spark):
    df = spark.createDataFrame([(-0.001,)], "x double")
    v = df.select(X.round_half_even("x", 2)).first()[0]
    assert v == 0.0 and str(v) == "0.0"


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(x)) for x in [1, 2, 3, 10]], "exercise_title string, set_weight_lbs double")
    stats = C.exercise_statistics(df).first()
    assert stats.q1 == 1.75 and stats.q3 == 4.75
    d = Q.describe_numeric(df, ["set_weight_lbs"]).first()
    assert (d.q25, d.q50, d.q75) == (1.75, 2.5, 4.75)


def stored_rows(spark, rows):
    """Rows of (workout_id, start, duration, volume, exercise, type, weight)."""
    full = [(w, s, s, 0, e, "", i, wt, 1, t, v, d, 0.0)
            for i, (w, s, d, v, e, t, wt) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.STORED)


def test_period_counts_and_labels(spark):
    starts = [dt.datetime(2025, 1, 29, 23, 59), dt.datetime(2025, 1, 30), dt.datetime(2025, 3, 1),
              dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 4, 2)]
    df = stored_rows(spark, [(f"w{i}", s, 1.0, 1.0, "e", "Push", 1.0) for i, s in enumerate(starts)])
    r = R.period_counts(df, dt.date(2025, 3, 31)).first()
    assert (r.past_month, r.prev_month) == (3, 2)
    pairs = spark.createDataFrame([(0, 0), (3, 0), (2, 2), (17, 16), (0, 4)], "c long, p long")
    labels = [x[0] for x in pairs.select(R.delta_label(F.col("c"), F.col("p"))).collect()]
    assert labels == ["0%", "100% up", "0.0%", "6.2%", "-100.0%"]


def test_weekly_buckets(spark):
    starts = [dt.datetime(2024, 1, 2), dt.datetime(2024, 6, 5), dt.datetime(2024, 12, 30)]
    df = stored_rows(spark, [(f"w{i}", s, 1.0, 1.0, "e", "Push", 1.0) for i, s in enumerate(starts)])
    weeks = {(r.year, r.week): r.workouts for r in R.weekly_workout_counts(df).collect()}
    assert weeks == {(2024, 1): 2, (2024, 23): 1}
    assert R.avg_weekly_workouts(df).first()[0] == 1.5


def test_daily_duration_weighs_sets(spark):
    day = dt.datetime(2025, 1, 1, 8)
    df = stored_rows(spark, [("a", day, 60.0, 1.0, "e", "Push", 1.0)] * 3 + [("b", day, 30.0, 1.0, "e", "Push", 1.0)])
    assert R.daily_avg_duration(df).first().avg_duration == 52.5


def test_daily_volume_all_null_is_zero(spark):
    df = stored_rows(spark, [("a", dt.datetime(2025, 1, 1), 1.0, None, "e", "Push", 1.0)])
    assert R.daily_volume(df).first().total_volume == 0.0


def test_weight_trend_line(spark):
    base = dt.datetime(2025, 1, 1)
    df = stored_rows(spark, [(f"w{i}", base + dt.timedelta(days=7 * i), 1.0, 1.0, "Bench", "Push", 100.0 + 5 * i)
                             for i in range(3)])
    r = R.weight_trend(df).first()
    assert r.slope == pytest.approx(5 / 7) and r.intercept == pytest.approx(100.0)
    assert r.r2 == pytest.approx(1.0) and r.n == 3


def test_duration_histogram_bins(spark):
    day = dt.datetime(2025, 1, 1)
    df = stored_rows(spark, [(f"w{i}", day, d, 1.0, "e", "Push", 1.0) for i, d in enumerate([30.0, 60.0, 90.0])])
    bins = sorted((r.bin, r.rows) for r in R.duration_histogram(df).collect())
    assert bins == [(1, 1), (11, 1), (20, 1)]
    one = stored_rows(spark, [("w", day, 45.0, 1.0, "e", "Push", 1.0)] * 2)
    assert [(r.bin, r.rows) for r in R.duration_histogram(one).collect()] == [(1, 2)]


def test_date_range_end_is_midnight(spark):
    df = stored_rows(spark, [("a", dt.datetime(2025, 1, 31), 1.0, 1.0, "e", "Push", 1.0),
                             ("b", dt.datetime(2025, 1, 31, 10), 1.0, 1.0, "e", "Push", 1.0)])
    kept = [r.workout_id for r in R.filter_date_range(df, "2025-01-01", "2025-01-31").collect()]
    assert kept == ["a"]


def test_dashboard_time_labels(spark):
    df = stored_rows(spark, [("a", dt.datetime(2025, 3, 9, 4, 5, 59), 1.0, 1.0, "e", "Push", 1.0)])
    r = df.select(X.format_dashboard_time("start_time"), X.local_date_label("start_time"),
                  X.local_clock_label("start_time")).first()
    assert tuple(r) == ("03/09/2025 04.05 AM", "3/8/2025", "11:05 PM")
    dst = spark.createDataFrame([(dt.datetime(2025, 3, 9, 7),)], "t timestamp_ntz")
    r = dst.select(X.local_date_label("t"), X.local_clock_label("t")).first()
    assert tuple(r) == ("3/9/2025", "3:00 AM")


def test_number_sets(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [("a", day, 0, "Bench", 0, 100.5), ("a", day, 0, "Bench", 2, 101.5), ("a", day, 1, "Fly", 0, 20.0)]
    df = spark.createDataFrame([(w, s, s, ei, e, "", si, wt, 1, "Push", 1.0, 1.0, 0.0)
                                for (w, s, ei, e, si, wt) in rows], schemas.STORED)
    out = R.number_sets(R.latest_workout_detail(df)).orderBy("exercise_order", "set_number").collect()
    assert [(r.exercise_order, r.exercise_title, r.set_number, r.weight) for r in out] == [
        (1, "Bench", 1, 100.0), (1, "Bench", 2, 102.0), (2, "Fly", 1, 20.0)]


def test_nested_page_flatten(spark):
    body = json.dumps({"workouts": [
        {"id": "w1", "title": "Push A", "start_time": "2025-03-09T04:05:00Z",
         "end_time": "2025-03-09T05:05:30Z", "updated_at": "x",
         "exercises": [
             {"index": 0, "title": "Bench", "notes": "", "sets": [
                 {"index": 0, "type": "normal", "weight_kg": 45, "reps": 10},
                 {"index": 1, "weight_kg": None, "reps": 8},
                 {"index": 5, "weight_kg": 0}]},
             {"index": 1, "title": "Fly", "notes": None, "sets": []},
             {"index": 2, "title": "Dip", "notes": None}]},
        {"id": "w2", "title": "Rest", "start_time": "junk", "end_time": "junk", "exercises": []},
        {"id": "w3", "title": "Rest"}]})
    pages = spark.createDataFrame(
        [(1, 1, 1, 200, dt.datetime(2025, 3, 10), body),
         (2, 1, 2, 200, dt.datetime(2025, 3, 10), body[:40]),
         (3, 1, 2, 500, dt.datetime(2025, 3, 10), "error"),
         (4, 1, 3, 504, dt.datetime(2025, 3, 10), None)], schemas.WORKOUT_PAGES)
    workouts = P.decoded_workouts(pages)
    assert sorted(r.id for r in workouts.collect()) == ["w1", "w2", "w3"]
    sets = P.flatten_sets(workouts).orderBy("set_index").collect()
    assert [(r.set_index, r.set_weight_lbs, r.set_reps) for r in sets] == [(0, 99.22, 10), (1, None, 8), (5, 0.0, None)]
    reasons = {r.fetch_id: r.reason for r in P.classify_fetches(pages).collect()}
    assert reasons == {1: None, 2: "malformed", 3: "status", 4: "status"}


def test_time_without_a_date_is_no_timestamp(spark):
    from liftlog.functions.expressions import parse_utc
    texts = ["10:00:00", "T10:00", " 7:05", "2024-03-01T10:00:00Z", "2024-03-01 10:00", "2024-03-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_utc("t").alias("u")).collect()
    assert [r.u is None for r in rows] == [True, True, True, False, False, False]
