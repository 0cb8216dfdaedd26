"""Plan shape: built-in expressions only, pruned scans, pushed filters."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from liftlog import schemas
from liftlog.operators import cleaning as C
from liftlog.operators import reports as R
from liftlog.sources import pages as P
from liftlog.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python(spark, tiny_dir):
    plan = plan_text(C.clean_sets(tables.read_set_log(spark, tiny_dir)))
    assert not any(n in plan for n in PYTHON_NODES)


def test_reports_have_no_python(spark, tiny_dir):
    stored = tables.read_stored_sets(spark, tiny_dir)
    for df in (R.weight_trend(R.top_exercise_rows(stored)), R.duration_histogram(stored),
               R.volume_share_by_type(stored), R.latest_workout_detail(stored)):
        assert not any(n in plan_text(df) for n in PYTHON_NODES)


def test_date_range_reaches_the_scan(spark, tiny_dir):
    stored = tables.read_stored_sets(spark, tiny_dir)
    ranged = R.filter_date_range(stored, dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    plan = plan_text(R.volume_by_type(ranged))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan
    assert "ReadSchema: struct<start_time:timestamp_ntz,workout_type:string,volume:double>" in plan


def test_histogram_shuffles_on_exercise_and_weight(spark, tiny_dir):
    plan = plan_text(C.weight_histogram(tables.read_set_log(spark, tiny_dir)))
    assert "partial_count" in plan
    assert "hashpartitioning(exercise_title" in plan and "_groupingexpression" in plan


def test_cleaning_does_not_shuffle_set_rows_by_exercise(spark, tiny_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    raw = tables.read_set_log(spark, tiny_dir)
    raw = raw.crossJoin(spark.range(1000)).drop("id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        for df in (C.clean_sets(raw), C.impute_weights(raw), C.weight_outliers(raw), C.weight_zscores(raw)):
            plan = plan_text(df)
            assert "BroadcastHashJoin" in plan and "hashpartitioning(exercise_title" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_each_page_body_is_parsed_once(spark, tiny_dir):
    plan = P.decoded_workouts(tables.read_workout_pages(spark, tiny_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_period_filter_reaches_the_scan(spark, tiny_dir):
    plan = plan_text(R.period_counts(tables.read_stored_sets(spark, tiny_dir), dt.date(2025, 3, 31)))
    assert "GreaterThanOrEqual(start_time,2025-01-30" in plan


weights = st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False).map(lambda x: round(x, 2)))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), weights, st.integers(0, 12)),
                min_size=1, max_size=40),
       st.integers(1, 7))
def test_cleaning_does_not_depend_on_partitioning(spark, rows, parts):
    data = [(f"w{i}", "Push", "2025-01-01T10:00:00Z", "2025-01-01T11:00:00Z", 0, e, "", i, w, r)
            for i, (e, w, r) in enumerate(rows)]
    df = spark.createDataFrame(data, schemas.SET_LOG)
    one = sorted(tuple(r) for r in C.clean_sets(df.coalesce(1)).collect())
    many = sorted(tuple(r) for r in C.clean_sets(df.repartition(parts)).collect())
    assert one == many
