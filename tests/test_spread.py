"""Shuffles get more tasks the larger their input is. Bookings built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from slotframe.operators import slots as sl
from slotframe.operators import spread
from slotframe.operators import timetable as tt
from slotframe.settings import TimetableSettings
from slotframe.sources.tables import BOOKINGS_SCHEMA
from tests.helpers import as_counter

STAFF = sl.ViewSpec("Staff", "[Start] [Module]")
PARAMS = TimetableSettings(cutoff=dt.date(2023, 12, 1))


@pytest.fixture(scope="module")
def bookings(spark):
    first = dt.date(2023, 9, 4)
    rows = [
        (f"f{n % 7}", n, first + dt.timedelta(days=n % 90), 540, 600, "Mon", "x", f"M{n}", "", "G", "R", f"P{n % 11}", "5", dt.datetime(2023, 9, 1))
        for n in range(3000)
    ]
    path = tempfile.mkdtemp() + "/bookings"
    spark.createDataFrame(rows, BOOKINGS_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.schema(BOOKINGS_SCHEMA).parquet(path)


def _timetable(rows):
    days = (PARAMS.calendar_start, PARAMS.last_grid_date)
    return tt.entity_timetables(sl.booking_slots(rows, [STAFF], days), [STAFF], PARAMS)


STEPS = {
    "booking_slots": lambda rows: sl.booking_slots(rows, [STAFF]),
    "slot_measures": lambda rows: sl.slot_measures(rows, [STAFF]),
    "slot_conflicts": lambda rows: sl.slot_conflicts(rows, ["Staff"]),
    "entity_timetables": _timetable,
}


@pytest.mark.parametrize("name", STEPS)
def test_large_inputs_get_more_tasks_and_the_same_rows(bookings, monkeypatch, name):
    def rows(df):
        return as_counter([[sorted(v) if isinstance(v, list) else v for v in r] for r in df.collect()])

    small = rows(STEPS[name](bookings))
    monkeypatch.setattr(spread, "TASK_BYTES", 1000)
    large = STEPS[name](bookings)
    assert large.rdd.getNumPartitions() > 8
    assert rows(large) == small
