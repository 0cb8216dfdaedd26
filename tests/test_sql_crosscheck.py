"""Every query that has cross-check SQL gives the same rows as DuckDB.

The SQL files sit beside the jobs in liftlog/plans/sql; each is an
independent statement of what the job returns, evaluated by DuckDB over the
same parquet tables.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from liftlog.plans import (
    cleaning_jobs,
    profiling_jobs,
    report_jobs,
    stored_jobs,
)
from tests.compare import duckdb_result, mismatches

SQL_DIR = Path(__file__).resolve().parents[1] / "liftlog" / "plans" / "sql"

JOBS = {}
for module in (cleaning_jobs, profiling_jobs, report_jobs, stored_jobs):
    for name in dir(module):
        if (SQL_DIR / f"{name}.sql").exists():
            JOBS[name] = getattr(module, name)

# Results rounded to two places may differ by one unit in the last place when
# the exact value sits on a rounding tie and the two engines sum in a
# different order.
TOLERANCE = {
    "weight_zscores": dict(rel=0, abs_=0.0100001),
    "clean_set_log": dict(rel=0, abs_=0.0100001),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = JOBS[name](spark, folder)
    expected = duckdb_result(folder, (SQL_DIR / f"{name}.sql").read_text())
    bad = mismatches(got, expected, **TOLERANCE.get(name, {}))
    assert not bad, f"{name}: {len(bad)} differing rows, e.g. {bad[:3]}"
