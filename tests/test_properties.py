"""Properties that hold for any input: partitioning never changes results, the timetable
is dense, totals ignore masking and the cut-off, and slot keys round-trip."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotframe import settings
from slotframe.functions import scalars
from slotframe.operators import bookings as bk
from slotframe.operators import slots as sl
from slotframe.plans import timetables as plans
from slotframe.sources import tables as src
from tests.helpers import as_counter


def _inputs(spark, folder):
    return (
        src.read_bookings(spark, folder),
        src.read_view_templates(spark, folder),
        src.read_calendar_pages(spark, folder),
    )


def test_winners_do_not_depend_on_partitioning(spark, odd_dir):
    bookings, templates, _ = _inputs(spark, odd_dir)
    specs = sl.view_specs(templates, ["Staff", "Venue"])
    results = [
        as_counter(sl.booking_slots(bk.usable_rows(bookings.repartition(n)), specs).collect()) for n in (1, 7, 23)
    ]
    assert results[0] == results[1] == results[2]


def test_timetable_is_dense_and_totals_ignore_masking(spark, small_dir):
    bookings, templates, pages = _inputs(spark, small_dir)
    default = plans.build_parts(bookings, templates, pages, views=["Staff", "Venue"])
    slots_per_entity = default.cells.groupBy("view", "entity").count().select("count").distinct().collect()
    assert [r["count"] for r in slots_per_entity] == [308]
    assert default.cells.select("view", "entity").distinct().count() == default.totals.count()

    shifted = settings.TimetableSettings(cutoff=dt.date(2023, 12, 1), weekend_days=("Sat", "Sun"), holiday_documents=(2,))
    other = plans.build_parts(bookings, templates, pages, shifted, views=["Staff", "Venue"])
    assert as_counter(default.totals.collect()) == as_counter(other.totals.collect())
    per_entity = other.cells.groupBy("view", "entity").count().select("count").distinct().collect()
    assert [r["count"] for r in per_entity] == [2 * ((dt.date(2023, 12, 1) - dt.date(2023, 9, 1)).days + 1)]


@hsettings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2199, 12, 31)), st.sampled_from(["AM", "PM"]))
def test_slot_keys_round_trip(spark, day, session):
    df = spark.createDataFrame([(day, session)], "date date, session string")
    key = scalars.slot_key(F.col("date"), F.col("session"))
    row = df.select(
        key.alias("k"), scalars.slot_key_time(key).alias("t"), scalars.slot_key_session(key).alias("s")
    ).first()
    assert row.k == f"{day.isoformat()} 00:00:00|{session}"
    assert (row.t, row.s) == (dt.datetime.combine(day, dt.time()), session)


@hsettings(max_examples=25, deadline=None)
@given(st.integers(min_value=-400, max_value=800))
def test_week_numbers_count_seven_day_periods(spark, offset):
    start = dt.date(2023, 9, 1)
    day = start + dt.timedelta(days=offset)
    got = spark.createDataFrame([(day,)], "d date").select(scalars.week_number("d", start).alias("w")).first().w
    assert got == (0 if offset < 0 else offset // 7 + 1)
