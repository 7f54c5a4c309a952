"""Jobs that choose among bookings, rooms and names, against searches over all choices.

Names, rooms and bookings built here are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from slotframe.operators import names, reports
from slotframe.operators import slots as sl
from slotframe.operators.resubmissions import resubmitted_files
from slotframe.operators.attendance import best_compatible_bookings
from slotframe.plans import jobs
from slotframe.sources import tables as src

DAY = dt.date(2023, 10, 2)


def frame(spark, rows):
    """Bookings from (source, row_no, Date, Start, End, Venue, Staff, Students)."""
    wide = [(s, n, d, a, b, "Mon", "x", "M1", "", "G", v, p, c, dt.datetime(2023, 9, 1)) for s, n, d, a, b, v, p, c in rows]
    return spark.createDataFrame(wide, src.BOOKINGS_SCHEMA)


# Names -----------------------------------------------------------------------------------


def one_error(a: str, b: str) -> bool:
    if re.sub("[^0-9]", "", a) != re.sub("[^0-9]", "", b):
        return False
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_name_pairs(counts):
    return {
        (view, a, b, counts[view, a], counts[view, b])
        for (view, a), (other, b) in itertools.combinations(sorted(counts, key=lambda k: (k[0], k[1].encode())), 2)
        if view == other and one_error(a, b)
    }


def test_name_pairs_match_a_comparison_of_all_names(spark):
    rng = random.Random(3)
    counts = {}
    for view in ("Staff", "Venue"):
        for _ in range(150):
            counts[view, "".join(rng.choices("aabé1😀", k=rng.randint(1, 5)))] = rng.randint(1, 9)
    df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "view string, name string, bookings bigint")
    got = [tuple(r) for r in names.one_error_apart(df).collect()]
    assert len(got) == len(set(got)) and set(got) == all_name_pairs(counts)


def test_names_are_compared_without_case_or_outer_space(spark, odd_dir):
    valid = jobs._valid(spark, odd_dir).select("Staff", "Venue")
    counts = collections.Counter()
    for row in valid.select(*[F.lower(F.regexp_replace(c, r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")) for c in ("Staff", "Venue")]).collect():
        counts.update((view, name) for view, name in zip(("Staff", "Venue"), row) if name)
    got = {tuple(r) for r in jobs.likely_same_entity(spark, odd_dir).collect()}
    assert got == all_name_pairs(counts)


# Bookings without overlap ----------------------------------------------------------------


def most_minutes(times):
    best = 0
    for size in range(len(times) + 1):
        for chosen in itertools.combinations(times, size):
            if all(a[1] <= b[0] or b[1] <= a[0] for a, b in itertools.combinations(chosen, 2)):
                best = max(best, sum(end - start for start, end in chosen))
    return best


def test_best_bookings_match_trying_every_set(spark):
    rng = random.Random(4)
    rows = []
    for person in range(40):
        for n in range(rng.randint(1, 8)):
            start = rng.randrange(480, 700, 20)
            rows.append((f"f{n % 2}", person * 10 + n, DAY, start, start + rng.choice([-20, 0, 20, 40, 60, 100]), "R", f"P{person % 37}", None))
    rows += [("f9", 1, DAY, 500, 600, "R", None, None)]
    days = collections.defaultdict(dict)
    for source, n, _, start, end, _, person, _ in rows:
        if person and end > start:
            days[person][source, n] = (start, end)
    got = {r.staff: r for r in best_compatible_bookings(frame(spark, rows)).collect()}
    assert got.keys() == days.keys()
    for person, row in got.items():
        chosen = [days[person][a.source, a.row_no] for a in row.attended]
        assert (row.date, row.offered, row.minutes) == (DAY, len(days[person]), most_minutes(list(days[person].values())))
        assert most_minutes(chosen) == sum(b - a for a, b in chosen) == row.minutes
        assert len(set(row.attended)) == len(row.attended)


# Rooms -----------------------------------------------------------------------------------


def most_placed(needs, sizes):
    """Maximum bipartite matching by augmenting paths."""
    taken = {}

    def place(i, seen):
        for room, size in enumerate(sizes):
            if needs[i] <= size and room not in seen:
                seen.add(room)
                if room not in taken or place(taken[room], seen):
                    taken[room] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(needs)))


def check_rooms(bookings, result):
    """``bookings``: (source, row_no) to (venue, date, session, students)."""
    sizes, busy = collections.defaultdict(int), collections.defaultdict(set)
    latest, seen = {}, collections.defaultdict(int)
    for key, (venue, date, session, students) in bookings.items():
        sizes[venue] = students if students is not None and not seen[venue] else max(sizes[venue], students if students is not None else sizes[venue])
        seen[venue] += students is not None
        busy[date, session].add(venue)
        latest[venue, date, session] = max(latest.get((venue, date, session), key), key)
    lost = collections.defaultdict(dict)
    for key, (venue, date, session, students) in bookings.items():
        if latest[venue, date, session] != key:
            lost[date, session][key] = students
    got = collections.defaultdict(dict)
    for r in result:
        assert bookings[r.source, r.row_no] == (r.venue, r.date, r.session, r.students)
        got[r.date, r.session][r.source, r.row_no] = r.new_venue
    assert {s: set(v) for s, v in got.items()} == {s: set(v) for s, v in lost.items()}
    for session, classes in got.items():
        given = [room for room in classes.values() if room is not None]
        assert len(given) == len(set(given)) and not busy[session] & set(given)
        assert all(room is None or (lost[session][key] or 0) <= sizes[room] for key, room in classes.items())
        free = [size for room, size in sizes.items() if room not in busy[session]]
        assert len(given) == most_placed([n or 0 for n in lost[session].values()], free)
    return got


def test_rooms_for_conflicts_on_stored_tables(spark, odd_dir):
    rows = sl.view_entries(jobs._valid(spark, odd_dir), ["Venue"], ["Students"]).where("entity <> 'ONLINE'")
    from slotframe.functions.scalars import parse_head_count

    bookings = {(r.source, r.row_no): (r.entity, r.date, r.session, r.n) for r in rows.withColumn("n", parse_head_count("Students")).collect()}
    check_rooms(bookings, jobs.rooms_for_conflicts(spark, odd_dir).collect())


# Holders and rules -----------------------------------------------------------------------


def test_free_people_are_those_of_the_free_slots(spark, small_dir):
    """Everyone in a team who is free in a session is listed among the free slots, and only they."""
    team = jobs._usable(spark, small_dir).where("Module is not null and Staff is not null").select("Module", "Staff").distinct()
    free = reports.free_slots(jobs.staff_timetable(spark, small_dir)).where("view = 'Staff'")
    want = team.join(free, F.col("Staff") == F.col("entity")).groupBy(F.col("Module").alias("module"), "date", "session").count()
    got = jobs.common_free_sessions(spark, small_dir).where("free > 0").select("module", "date", "session", F.col("free").alias("count"))
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


# Files -----------------------------------------------------------------------------------


def test_files_that_share_half_of_the_smaller_one(spark):
    """Random files over few bookings, so that many hold the same ones, against all pairs."""
    rng = random.Random(7)
    held = {f"f{i}.xlsx": {rng.choice([rng.randrange(12), rng.randrange(60)]) for _ in range(rng.randint(1, 14))} for i in range(60)}
    held["copy.xlsx"] = held["f3.xlsx"]
    rows = [(source, i, DAY, n, n + 10, None if n % 5 else "R", "R" if n % 5 else None, "1") for source, have in held.items() for i, n in enumerate([*have, *have])]
    want = {
        (a, b, len(held[a]), len(held[b]), len(held[a] & held[b]))
        for a, b in itertools.combinations(sorted(held), 2) if 2 * len(held[a] & held[b]) >= min(len(held[a]), len(held[b]))
    }
    got = [tuple(r) for r in resubmitted_files(frame(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == want
