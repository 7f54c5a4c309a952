"""Jobs without a SQL statement, checked against brute-force answers and tolerances."""

from __future__ import annotations

import collections
import dataclasses
import math

import pytest
from pyspark.sql import functions as F

from slotframe.operators import bookings as bk
from slotframe.operators import reports as rp
from slotframe.operators import slots as sl
from slotframe.operators import sketches as sk
from slotframe.plans import jobs
from slotframe.sources import tables as src


def test_ranges_give_the_same_positions_as_one_sort(spark, odd_dir):
    """Positions from several key ranges equal a plain sort of each view's entities."""
    raw = src.read_bookings(spark, odd_dir)
    cut = rp.distinct_entities(bk.drop_footer(raw), ["Staff", "Venue"], ranges=37).collect()
    got = {(r.view, r.entity): r.position for r in cut}
    expected = {}
    for view in ("Staff", "Venue"):
        names = sorted({r.entity for r in cut if r.view == view}, key=lambda s: s.encode("utf-8"))
        expected.update({(view, name): i + 1 for i, name in enumerate(names)})
    assert got == expected


def test_entity_order_by_ranges_matches_one_window(spark, odd_dir):
    usable = bk.usable_rows(src.read_bookings(spark, odd_dir))
    wide = {tuple(r) for r in sl.entity_order(usable, ["Staff", "Venue"], ranges=50).collect()}
    single = {tuple(r) for r in sl.entity_order(usable, ["Staff", "Venue"]).collect()}
    assert wide == single


def test_distinct_estimates_within_five_percent(spark, odd_dir):
    raw = bk.drop_footer(src.read_bookings(spark, odd_dir))
    estimates = {r.view: r.distinct_estimate for r in sk.approx_distinct_entities(raw, ["Staff", "Venue"]).collect()}
    for view in ("Staff", "Venue"):
        exact = raw.select(view).where(F.col(view).isNotNull()).distinct().count()
        assert abs(estimates[view] - exact) <= 0.05 * exact


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    slots = jobs.booking_slots(spark, odd_dir)
    values = collections.defaultdict(list)
    for r in slots.select("view", "hours").collect():
        values[r.view].append(float(r.hours))
    for r in sk.approx_quantiles(slots).collect():
        ordered = sorted(values[r.view])
        n = len(ordered)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - r.value) < 1e-9]
        assert ranks, f"{r.value} is not one of the hours of {r.view}"
        assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_frequent_rooms_meet_the_thresholds(spark, odd_dir):
    valid = bk.valid_bookings(src.read_bookings(spark, odd_dir))
    got = {r.venue: r.estimate for r in sk.frequent_values(valid, "Venue", 0.01, "venue").collect()}
    counts = collections.Counter(r.Venue for r in valid.select("Venue").collect() if r.Venue is not None)
    n = sum(counts.values())
    for venue, count in counts.items():
        if count >= 0.01 * n:
            assert venue in got and abs(got[venue] - count) <= 0.005 * n
        if count < 0.005 * n:
            assert venue not in got
    assert "ONLINE" in got


@pytest.mark.parametrize("name", ["staff_timetable_wide", "venue_timetable_wide"])
def test_wide_grid_holds_every_cell(spark, odd_dir, tmp_path, name):
    """The saved grid has every description, number and total, in the columns its header names."""
    view, fields = ("Staff", 2) if name.startswith("staff") else ("Venue", 3)
    getattr(jobs, name)(spark, odd_dir).write.parquet(str(tmp_path / "grid"))
    pages = collections.defaultdict(dict)
    for row in spark.read.parquet(str(tmp_path / "grid")).collect():
        pages[row.page][row.line] = row
    got = {}
    for lines in pages.values():
        header = list(lines[0])[7:]
        assert sorted(lines) == list(range(309))
        for at in range(0, len(header), fields):
            if header[at] is not None:
                for line, row in lines.items():
                    key = (header[at], row.Date, row.Session)
                    assert key not in got
                    got[key] = tuple(row[7 + at: 7 + at + fields])
    text = lambda v: None if v is None else str(v)
    want = {}
    for c in jobs._parts(spark, odd_dir, [view]).cells.collect():
        numbers = ("PH", "PH") if c.status == "public_holiday" else (text(c.hours), text(c.students))
        want[c.entity, c.date_label, c.session] = (c.detail, *numbers)[:fields]
        totals = (f"{c.entity}(Hours:{c.total_hours})", f"{c.entity}(Student Number:{c.total_students})")
        want[c.entity, "Date", "Session"] = (c.entity, *totals)[:fields]
    assert got == want


def test_overlapping_bookings_by_ranges_match_all_pairs(spark, odd_dir):
    """Every listed booking overlaps some earlier-starting booking of its entity that day,
    and every such booking is listed, whether the rows form one key range or many."""
    valid = bk.valid_bookings(src.read_bookings(spark, odd_dir))
    rows = valid.select("source", "row_no", "Date", "Start", "End", "Staff", "Venue").collect()
    expected = set()
    for view in ("Staff", "Venue"):
        groups = collections.defaultdict(list)
        for r in rows:
            if r[view] is not None and r.End > r.Start:
                groups[(r[view], r.Date)].append((r.Start, r.End, r.source, r.row_no))
        for items in groups.values():
            items.sort()
            for i, (start, end, source, row_no) in enumerate(items):
                if any(other[1] > start for other in items[:i]):
                    expected.add((view, source, row_no))
    for ranges in (None, 40):
        got = rp.overlapping_bookings(valid, ["Staff", "Venue"], ranges=ranges)
        assert {(r.view, r.source, r.row_no) for r in got.collect()} == expected


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_make_up_plan_equals_serving_one_class_after_another(spark, request, tables):
    base_dir = request.getfixturevalue(tables)
    params = dataclasses.replace(jobs.DEFAULTS, cutoff=jobs.DEFAULTS.calendar_end)
    masked = {r.date: r._masked for r in jobs._days(spark, base_dir, params).collect()}
    sessions = [(day, s) for day in sorted(masked) if not masked[day] for s in ("AM", "PM")]
    busy, latest = set(), {}
    for r in bk.valid_bookings(src.read_bookings(spark, base_dir)).collect():
        slot = (r.Date, "AM" if r.Start < 720 else "PM")
        busy |= {("Staff", r.Staff, slot), ("Venue", r.Venue, slot)}
        if r.Staff is not None:
            key = (r.Staff, slot)
            latest[key] = max(latest.get(key, ("", 0, "")), (r.source, r.row_no, r.Venue or ""))
    lost = sorted(
        (slot, source, row_no, staff, venue)
        for (staff, slot), (source, row_no, venue) in latest.items() if venue and masked.get(slot[0])
    )
    want = {}
    for slot, source, row_no, staff, venue in lost:
        free = (
            s for s in sessions
            if s > slot and ("Staff", staff, s) not in busy and (venue == "ONLINE" or ("Venue", venue, s) not in busy)
        )
        made = next(free, (None, None))
        busy |= {("Staff", staff, made), ("Venue", venue, made)} if made[0] else set()
        want[source, row_no] = (staff, venue, *slot, *made)
    got = {(r.source, r.row_no): tuple(r)[2:] for r in jobs.make_up_plan(spark, base_dir).collect()}
    assert want and got == want
