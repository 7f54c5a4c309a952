"""Each job agrees with its plain-SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from slotframe.plans import jobs
from slotframe.plans.equivalent_sql import EQUIVALENT_SQL
from tests.helpers import assert_same_rows, duckdb_rows

NAMES = sorted(EQUIVALENT_SQL)
# Whole-timetable jobs take longest; the odd tables run the cheaper ones and one timetable.
ODD_NAMES = [n for n in NAMES if n not in {
    "all_timetables", "build_timetables", "write_timetable_views", "status_summary",
    "weekly_entity_hours", "entity_utilisation", "free_slots", "busiest_sessions",
}]


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    columns, rows = duckdb_rows(small_dir, EQUIVALENT_SQL[name])
    assert_same_rows(getattr(jobs, name)(spark, small_dir), columns, rows)


@pytest.mark.parametrize("name", ODD_NAMES)
def test_odd_tables(spark, odd_dir, name):
    columns, rows = duckdb_rows(odd_dir, EQUIVALENT_SQL[name])
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), columns, rows)
