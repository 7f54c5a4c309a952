"""Booking slots: one winning booking per view, entity, date and session.

A *view* is a booking column whose values are the entities of a timetable (``Staff``
gives people, ``Venue`` rooms). When several bookings of one entity fall into the same
session, the one latest in source order wins: greatest ``source`` (binary order), then
greatest ``row_no``. Times are not compared.

Bookings are spread by entity and month before anything is sorted, over more tasks the larger the
input is, so a task's memory does not grow with it. Each entry carries what its view shows of it, so
a winner is complete where it is found and no join back to the bookings follows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotframe.functions import scalars
from slotframe.operators.bookings import ROW_KEY
from slotframe.operators.ranking import dense_position
from slotframe.operators.spread import spread, tasks_for

SLOT_KEY = ["view", "entity", "date", "session"]


@dataclass(frozen=True)
class ViewSpec:
    """One timetable view: its column, description template and head-count column."""

    view: str
    template: str
    count_column: str | None = None


def view_specs(
    view_templates: DataFrame,
    views: Sequence[str] | None = None,
) -> list[ViewSpec]:
    """Read the view templates, a small configuration table, into view specs.

    The table has one row per view, each a column of the bookings, so it is small.
    With ``views`` given, only those are returned, in that order.
    """
    rows = view_templates.select("view", "template", "count_column").collect()
    specs = {
        r["view"]: ViewSpec(r["view"], r["template"], scalars.strip_one_paren_pair(r["count_column"]))
        for r in rows
    }
    if views is None:
        return [specs[v] for v in sorted(specs)]
    absent = [v for v in views if v not in specs]
    if absent:
        raise ValueError(f"no template for views: {', '.join(absent)}")
    return [specs[v] for v in views]


def view_entries(
    valid: DataFrame,
    views: Sequence[str],
    carry: Sequence[str] = (),
    shown: Callable[[str], Mapping[str, Column]] = lambda view: {},
) -> DataFrame:
    """One narrow row per booking and view whose view column is not null, keeping the
    ``carry`` columns as they are. ``shown`` gives further columns, the same names for every view.

    The entity is the view column's exact value: case and spaces matter.
    """
    for v in views:
        if v not in valid.columns:
            raise ValueError(f"bookings have no column {v!r} for that view")
    pairs = F.explode(F.array(*[
        F.struct(
            F.lit(v).alias("view"), F.col(v).cast("string").alias("entity"), *[c.alias(n) for n, c in shown(v).items()]
        )
        for v in views
    ]))
    own = list(shown(views[0])) if views else []
    return (
        valid.select(
            *ROW_KEY,
            F.col("Date").alias("date"),
            scalars.session_of("Start").alias("session"),
            *[F.col(c).alias(f"_carry_{c}") for c in carry],
            pairs.alias("_pair"),
        )
        .select(
            "_pair.view", "_pair.entity", "date", "session", *ROW_KEY,
            *[F.col(f"_carry_{c}").alias(c) for c in carry], *[f"_pair.{n}" for n in own],
        )
        .where(F.col("entity").isNotNull())
    )


# Entities come first because they differ most, which keeps sorting by slot quick.
_SLOT = ["entity", "date", "session", "view", "month"]
_MONTH = ["view", "entity", "month"]


def _latest_first() -> WindowSpec:
    """Each slot's bookings from the latest in source order on."""
    return Window.partitionBy(*_SLOT).orderBy(F.col("source").desc(), F.col("row_no").desc())


def _dealt(entries: DataFrame, spread_by: Sequence[str] = _MONTH, tasks: int | None = None) -> DataFrame:
    return spread(entries.withColumn("month", F.trunc("date", "month")), *spread_by, tasks=tasks)


def winners(
    entries: DataFrame, spread_by: Sequence[str] = _MONTH, tasks: int | None = None, keep_month: bool = False
) -> DataFrame:
    """Keep the latest booking in source order for each view, entity, date and session.

    Entries are spread over the tasks by entity and month, since a shared room may hold a large part
    of all bookings. Where each slot has few entries, ``["view", "entity"]`` leaves every entity's
    winners together, and steps by entity need no further shuffle. With ``keep_month``, the winners
    carry the ``month`` by which they lie together.
    """
    ranked = _dealt(entries, spread_by, tasks).withColumn("_rank", F.row_number().over(_latest_first()))
    return ranked.where(F.col("_rank") == 1).drop("_rank", *([] if keep_month else ["month"]))


def _per_view(specs: Sequence[ViewSpec], build) -> Column:
    expr = None
    for spec in specs:
        value = build(spec)
        if value is None:
            continue
        expr = F.when(F.col("view") == spec.view, value) if expr is None else expr.when(F.col("view") == spec.view, value)
    return expr


def payload_columns(specs: Sequence[ViewSpec], available: Sequence[str]) -> list[str]:
    """Booking columns needed to describe and measure the winners of these views."""
    names = ["Date", "Start", "End"]
    for spec in specs:
        names += [c for c in scalars.template_columns(spec.template) if c in available]
        if spec.count_column and spec.count_column in available:
            names.append(spec.count_column)
    return [c for c in dict.fromkeys(names) if c not in ROW_KEY]


def described(won: DataFrame, specs: Sequence[ViewSpec], keep: Sequence[str] = ()) -> DataFrame:
    """Detail, hours and head count of winning slots that carry their payload columns, and the
    ``keep`` columns as they are."""
    available = set(won.columns)
    detail = _per_view(specs, lambda s: scalars.render_template(s.template, available))
    students = _per_view(
        specs,
        lambda s: scalars.parse_head_count(s.count_column) if s.count_column and s.count_column in available else None,
    )
    return won.select(
        "view", "entity", F.col("Date").alias("date"), "session",
        *ROW_KEY,
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
        scalars.duration_hours("Start", "End").alias("hours"),
        (students if students is not None else F.lit(None)).cast("int").alias("students"),
        *keep,
    )


def _shown(rows: DataFrame, specs: Sequence[ViewSpec], detail: Callable[[ViewSpec], Column] | None = None) -> DataFrame:
    """Each view's entries with hours and head count, and with a description if ``detail`` gives one."""
    by_view = {s.view: s for s in specs}

    def shown(view: str) -> dict[str, Column]:
        spec = by_view[view]
        counted = spec.count_column and spec.count_column in rows.columns
        students = scalars.parse_head_count(spec.count_column) if counted else F.lit(None)
        texts = {"detail": detail(spec)} if detail else {}
        return texts | {"hours": scalars.duration_hours("Start", "End"), "students": students.cast("int")}

    return view_entries(rows, list(by_view), shown=shown)


def described_entries(
    rows: DataFrame, specs: Sequence[ViewSpec], days: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Every booking as each view would show it if it won its slot. Nothing is moved for it."""
    available = set(rows.columns)

    def detail(spec: ViewSpec) -> Column:
        text = scalars.render_template(spec.template, available)
        return F.when(F.col("Date").between(*map(F.lit, days)), text) if days else text

    return _shown(rows, specs, detail)


def slot_measures(rows: DataFrame, specs: Sequence[ViewSpec]) -> DataFrame:
    """Winning slots with hours and head count but no description.

    Columns: view, entity, date, session, source, row_no, hours, students.
    """
    return winners(_shown(rows, specs), tasks=tasks_for(rows))


def booking_slots(
    rows: DataFrame, specs: Sequence[ViewSpec], days: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Winning booking per view, entity, date and session, with description, hours and head
    count (head count only for views that name a count column).

    ``rows`` are bookings without footers and with a date and both times; exact copies
    may remain (see ``bookings.usable_rows``): they tie, so any copy gives the answer.
    With ``days``, only slots from the first to the last of them are described, and slots carry
    the ``month`` by which they lie together.
    """
    return winners(described_entries(rows, specs, days), tasks=tasks_for(rows), keep_month=days is not None)


def slot_conflicts(rows: DataFrame, views: Sequence[str]) -> DataFrame:
    """Every booking overridden by another one of the same entity and session, with its winner.
    Copies in ``rows`` count once."""
    return overridden(view_entries(rows, views), tasks_for(rows))


def overridden(entries: DataFrame, tasks: int | None = None) -> DataFrame:
    """The entries that are not their slot's winner, each once, with that winner.

    A slot's bookings are read in order, the winner first and copies next to each other, so one
    pass finds all.
    """
    latest = _latest_first()
    winner = F.first(F.struct(*ROW_KEY)).over(latest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.lag(F.struct(*ROW_KEY)).over(latest)
    return (
        _dealt(entries, tasks=tasks).select(*SLOT_KEY, *ROW_KEY, winner.alias("_winner"), before.alias("_before"))
        .where((F.struct(*ROW_KEY) != F.col("_winner")) & (F.struct(*ROW_KEY) != F.col("_before")))
        .select(*SLOT_KEY, *ROW_KEY, F.col("_winner.source").alias("winner_source"), F.col("_winner.row_no").alias("winner_row_no"))
    )


def entity_order(rows: DataFrame, views: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Position of each entity within its view by first appearance: earliest date, morning
    before afternoon, then source order. Not alphabetical. Copies in ``rows`` do not matter."""
    entries = view_entries(rows, views)
    first = entries.groupBy("view", "entity").agg(
        F.min(F.struct(
            F.col("date").alias("date"),
            scalars.session_rank("session").alias("session_rank"),
            F.col("source").alias("source"),
            F.col("row_no").alias("row_no"),
        )).alias("first")
    )
    ranked = dense_position(
        first, ["view"], [F.col("first.date"), F.col("first.session_rank"), F.col("first.source"), F.col("first.row_no")],
        ranges=ranges,
    )
    return ranked.select("view", "entity", "position")


def booking_measures(valid: DataFrame, calendar_start) -> DataFrame:
    """Per booking: session, hours, head count, academic week and display labels."""
    return valid.select(
        *ROW_KEY,
        scalars.session_of("Start").alias("session"),
        scalars.duration_hours("Start", "End").alias("hours"),
        scalars.parse_head_count("Students").alias("students"),
        scalars.week_number("Date", calendar_start).alias("week"),
        scalars.date_label("Date").alias("date_label"),
        scalars.day_name("Date").alias("day"),
    )
