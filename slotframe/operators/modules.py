"""Modules over the weeks: when their teachers are all free, and which classes missed a week."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotframe import settings
from slotframe.functions import scalars
from slotframe.operators.slots import view_entries
from slotframe.operators.timetable import calendar_date, numbered_session, session_number


def common_free_sessions(rows: DataFrame, days: DataFrame, params: settings.TimetableSettings) -> DataFrame:
    """How many of each module's teachers are free in each working session.

    ``days`` are the grid's days with their mask. A module's team is everybody who teaches it on
    any date; a person is free in a session without a booking of theirs for any module. Each
    person's sessions are gathered once (at most one entry per grid session) and then counted for
    every module they teach, summed before they are shuffled. Copies in ``rows`` do not matter.
    """
    first, in_day = params.calendar_start, len(settings.SESSIONS)
    # One row per calendar day.
    open_days = sorted(r.date for r in days.where(~F.col("_masked")).select("date").collect())
    numbers = [(day - first).days * in_day + s for day in open_days for s in range(in_day)]
    working = F.array(*map(F.lit, numbers)).cast("array<int>")

    team = rows.where("Module is not null and Staff is not null").select(F.col("Module").alias("module"), F.col("Staff").alias("staff")).distinct()
    inside = F.col("date").between(F.lit(first), F.lit(params.last_grid_date))
    booked = (
        view_entries(rows, ["Staff"]).where(inside).groupBy(F.col("entity").alias("staff"))
        .agg(F.array_intersect(F.collect_set(session_number(first)), working).alias("booked"))
    )
    none = F.lit(0).cast("bigint")
    every = team.groupBy("module").agg(F.count("*").alias("team")).select("module", "team", none.alias("busy"), F.explode(working).alias("number"))
    busy = team.join(booked, "staff").select("module", none.alias("team"), F.lit(1).cast("bigint").alias("busy"), F.explode("booked").alias("number"))
    counted = every.unionByName(busy).groupBy("module", "number").agg(F.max("team").alias("team"), F.sum("busy").alias("busy"))
    date, session = numbered_session("number", first)
    return counted.select(
        "module", date.alias("date"), session.alias("session"), "team", (F.col("team") - F.col("busy")).alias("free"),
        (F.col("busy") == 0).alias("all_free"),
    )


def booking_series(rows: DataFrame, holidays: Sequence[dt.date], params: settings.TimetableSettings) -> DataFrame:
    """Weekly classes with the dates they missed, split by whether a holiday explains them.

    A class is all bookings in the calendar with the same module, task, group, weekday and start;
    it needs two different dates. ``held`` counts its dates. A class has at most one date per
    calendar week, so its dates fit in one row. Copies in ``rows`` do not matter.
    """
    known = F.array(*[F.lit(d) for d in holidays]).cast("array<date>")
    text = {"module": "Module", "task": "Task", "gp": "Gp"}
    classes = (
        rows.withColumn("date", F.col("Date")).where(F.col("Module").isNotNull() & calendar_date(params))
        .groupBy(*[F.col(c).alias(n) for n, c in text.items()], scalars.day_name("Date").alias("day"), F.col("Start").alias("start"))
        .agg(F.sort_array(F.collect_set("Date")).alias("_dates"))
        .where(F.size("_dates") > 1)
    )
    first, last = F.element_at("_dates", 1), F.element_at("_dates", -1)
    missed = F.array_except(F.sequence(first, last, F.make_interval(weeks=F.lit(1))), F.col("_dates"))
    return classes.withColumn("_missed", missed).select(
        *text, "day", "start", first.alias("first_date"), last.alias("last_date"), F.size("_dates").alias("held"),
        F.array_intersect("_missed", known).alias("holiday_dates"), F.array_except("_missed", known).alias("missed_dates"),
    )
