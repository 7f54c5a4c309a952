"""Physical-plan checks: the core jobs stay inside the JVM, prune columns and push filters
to the scan, and never run a window over a whole table in one task."""

from __future__ import annotations

import re

import pytest
from slotframe.operators import slots
from slotframe.plans import jobs
from slotframe.sources.tables import read_bookings, read_view_templates

CORE = [
    "booking_slots", "slot_conflicts", "entity_totals", "all_timetables", "holiday_calendar",
    "holiday_calendar_with_suspensions", "entity_order", "distinct_entities", "ingest_summary",
    "status_summary", "load_bookings", "top_entities_by_hours",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("name", CORE)
def test_no_window_without_partition(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan)


def test_bookings_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(jobs.booking_slots(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "Start" in line]
    assert scans
    for line in scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        assert "loaded_at" not in columns and "Weekday" not in columns
    assert any("IsNotNull(Date)" in line for line in scans)


def test_holiday_dates_are_broadcast_to_the_grid(spark, small_dir):
    plan = _plan(jobs.staff_timetable(spark, small_dir))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["drop_footer", "entity_totals"])
def test_bookings_stay_in_place_when_footers_go(spark, small_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_wide_grids_build_the_timetable_once(spark, small_dir):
    """Headers come from the same pass as the cells."""
    assert "Union" not in _plan(jobs.staff_timetable_wide(spark, small_dir))


def test_wide_grids_move_only_what_entities_do_not_share(spark, small_dir):
    """Empty and masked cells go to their page once a line, and no cell is sorted to find its page."""
    plan = _plan(jobs.venue_timetable_wide(spark, small_dir))
    assert re.search(r"ShuffledHashJoin \[view", plan) and re.search(r"own#\d+ OR \(_place#\d+ = 0\)", plan)


@pytest.mark.parametrize("name", ["slot_conflicts", "all_timetables", "status_summary", "entity_utilisation", "free_slots", "booking_slots"])
def test_winners_are_complete_where_they_are_found(spark, small_dir, name):
    """Bookings meet their slot once; nothing is joined back to them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not re.search(r"SortMergeJoin \[(source|view|entity)", _plan(getattr(jobs, name)(spark, small_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
