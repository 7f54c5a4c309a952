"""Make-up sessions for classes lost to weekends and holidays.

Lost classes are served in order of their slot, then source order; each takes the earliest later
session in which its person and its room are both free. Taken one by one that is a serial job, so
it runs in repeated passes over all classes: a pass serves every room's classes in order, all rooms
at once, and avoids the sessions that earlier classes of the same person took in the pass before.
When a pass changes nothing, every class has what the serial order would give it.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotframe import settings
from slotframe.operators.bookings import ROW_KEY
from slotframe.operators.slots import view_entries, winners
from slotframe.operators.timetable import calendar_date, numbered_session, session_number
from slotframe.session import shared_dir

# Classes in a room that is always free depend on no other class there and are spread over
# this many groups.
SPREAD = 4096
_PLAN = (
    "source string, row_no bigint, staff string, venue string, number int, spread int, "
    "booked array<int>, made int, changed boolean"
)


def _serve_rooms(open_sessions: Sequence[int]):
    """A pass over classes sorted by room and order; it keeps one room's sessions at a time."""

    def serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        room, in_room = None, set()
        for batch in batches:
            made = []
            for venue, spread, number, booked, in_person in zip(
                batch["venue"], batch["spread"], batch["number"], batch["booked"], batch["in_person"]
            ):
                if spread or venue != room:
                    room, in_room = (None if spread else venue), set()
                busy = in_room.union(booked, in_person)
                later = range(bisect.bisect_right(open_sessions, number), len(open_sessions))
                session = next((open_sessions[i] for i in later if open_sessions[i] not in busy), None)
                if session is not None:
                    in_room.add(session)
                made.append(session)
            new = pd.Series(made, index=batch.index, dtype="Int32")
            old = batch["made"].astype("Int32")
            changed = new.fillna(-1) != old.fillna(-1)
            yield batch.drop(columns="in_person").assign(made=new, changed=changed.astype(bool))

    return serve


def make_up_plan(
    rows: DataFrame, days: DataFrame, params: settings.TimetableSettings, always_free: Sequence[str] = ("ONLINE",)
) -> DataFrame:
    """One row per lost class with the date and session of its make-up, null if none is left.

    ``rows`` are usable bookings, ``days`` the calendar's days with their mask. A lost class is a
    person's winning booking in a room on a masked day. Rooms named in ``always_free`` hold any
    number of classes at once.
    """
    shared_dir(rows.sparkSession)  # checkpoints go to the shared folder
    first = params.calendar_start
    in_day = len(settings.SESSIONS)
    # One row per calendar day.
    open_days = [r.date for r in days.where(~F.col("_masked")).select("date").collect()]
    open_sessions = sorted((day - first).days * in_day + s for day in open_days for s in range(in_day))

    free_room = F.col("venue").isin(*always_free)
    lost = (
        winners(view_entries(rows, ["Staff"], ["Venue"]))
        .where(F.col("Venue").isNotNull())
        .join(F.broadcast(days.where("_masked").select("date")), "date")
        .select(*ROW_KEY, F.col("entity").alias("staff"), F.col("Venue").alias("venue"), session_number(first).alias("number"))
        .withColumn("spread", F.when(free_room, F.pmod(F.xxhash64(*ROW_KEY), F.lit(SPREAD)) + 1).otherwise(0).cast("int"))
    )
    # At most one number per calendar session for each person and room.
    booked = (
        view_entries(rows, ["Staff", "Venue"]).where(calendar_date(params))
        .groupBy("view", "entity").agg(F.collect_set(session_number(first)).alias("sessions"))
    )
    persons = booked.where("view = 'Staff'").select(F.col("entity").alias("staff"), F.col("sessions").alias("_person"))
    rooms = booked.where("view = 'Venue'").select(
        F.col("entity").alias("venue"), F.lit(0).alias("spread"), F.col("sessions").alias("_room")
    )
    none = F.array().cast("array<int>")
    plan = (
        lost.join(persons, "staff", "left").join(rooms, ["venue", "spread"], "left")
        .withColumn("booked", F.array_union(F.coalesce("_person", none), F.coalesce("_room", none)))
        .select(*ROW_KEY, "staff", "venue", "number", "spread", "booked", F.lit(None).cast("int").alias("made"))
        .checkpoint()
    )
    # A person has at most one class per session.
    earlier = Window.partitionBy("staff").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        plan = (
            plan.drop("changed").withColumn("in_person", F.collect_list("made").over(earlier))
            .repartition("venue", "spread")
            .sortWithinPartitions("venue", "spread", "number", *ROW_KEY)
            .mapInPandas(_serve_rooms(open_sessions), _PLAN)
            .checkpoint()
        )
        if plan.where("changed").isEmpty():
            break
    date, session = numbered_session("number", first)
    made_date, made_session = numbered_session("made", first)
    return plan.select(
        *ROW_KEY, "staff", "venue", date.alias("date"), session.alias("session"),
        made_date.alias("make_up_date"), made_session.alias("make_up_session"),
    )
