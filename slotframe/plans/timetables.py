"""End-to-end timetable plans: bookings, templates and calendar pages to timetables.

Each function returns a lazy DataFrame; nothing runs until an action or a write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from slotframe import settings
from slotframe.sinks.tables import new_version, publish, write_table
from slotframe.operators import bookings as bk
from slotframe.operators import holidays as hol
from slotframe.operators import slots as sl
from slotframe.operators import timetable as tt


@dataclass
class TimetableParts:
    """The intermediate tables of one build, for reuse by reports and writers."""

    specs: list[sl.ViewSpec]
    usable: DataFrame
    slots: DataFrame
    totals: DataFrame
    holidays: DataFrame
    holiday_dates: DataFrame
    cells: DataFrame


def holidays_for(calendar_pages: DataFrame, params: settings.TimetableSettings) -> DataFrame:
    """Holiday table of the calendar documents, from the configured pages."""
    return hol.holiday_calendar(calendar_pages, params.holiday_pages, params.include_suspensions)


def build_parts(
    bookings: DataFrame,
    view_templates: DataFrame,
    calendar_pages: DataFrame,
    params: settings.TimetableSettings = settings.TimetableSettings(),
    views: Sequence[str] | None = None,
) -> TimetableParts:
    """Plan every table of a timetable build for the given views (all templated views by
    default), sharing one pass over the bookings."""
    specs = sl.view_specs(view_templates, views if views is not None else params.views)
    usable = bk.usable_rows(bookings)
    slots = sl.booking_slots(usable, specs)
    totals = tt.entity_totals(slots, specs)
    holidays = holidays_for(calendar_pages, params)
    dates = hol.holiday_dates(holidays, params.holiday_documents, params.calendar_start, params.last_grid_date)
    shown = sl.booking_slots(usable, specs, (params.calendar_start, params.last_grid_date))
    cells = tt.timetable_cells(shown, specs, dates, params)
    return TimetableParts(specs, usable, slots, totals, holidays, dates, cells)


def all_timetables(
    bookings: DataFrame,
    view_templates: DataFrame,
    calendar_pages: DataFrame,
    params: settings.TimetableSettings = settings.TimetableSettings(),
    views: Sequence[str] | None = None,
) -> DataFrame:
    """Timetable cells for every templated view (or the views named)."""
    return build_parts(bookings, view_templates, calendar_pages, params, views).cells


def staff_timetable(bookings, view_templates, calendar_pages, params=settings.TimetableSettings()) -> DataFrame:
    """The per-person timetable."""
    return all_timetables(bookings, view_templates, calendar_pages, params, ["Staff"])


def venue_timetable(bookings, view_templates, calendar_pages, params=settings.TimetableSettings()) -> DataFrame:
    """The per-room timetable, with head counts."""
    return all_timetables(bookings, view_templates, calendar_pages, params, ["Venue"])


def run_timetables(
    bookings: DataFrame,
    booking_files: DataFrame,
    view_templates: DataFrame,
    calendar_pages: DataFrame,
    out_dir: str,
    params: settings.TimetableSettings = settings.TimetableSettings(),
) -> dict[str, str]:
    """The whole run, written as a new version of ``out_dir``: header audit, rejected rows, holidays,
    winning slots, totals with header labels, and the timetable partitioned by view.

    The winning slots are written once and read back, which cuts the lineage: totals and
    timetable both start from that table instead of recomputing winners. All outputs are
    published together at the end; a rerun replaces them, views no longer configured included.
    """
    spark = bookings.sparkSession
    specs = sl.view_specs(view_templates, params.views)
    version = new_version(out_dir)
    paths = {name: f"{version}/{name}" for name in ("header_audit", "rejects", "holidays", "slots", "totals", "timetable")}
    write_table(bk.missing_columns(booking_files), paths["header_audit"])
    write_table(bk.rejected_bookings(bookings), paths["rejects"])
    write_table(holidays_for(calendar_pages, params), paths["holidays"])
    write_table(sl.booking_slots(bk.usable_rows(bookings), specs), paths["slots"])
    slots = spark.read.parquet(paths["slots"])
    holidays = spark.read.parquet(paths["holidays"])
    totals = tt.entity_totals(slots, specs)
    labelled = totals.join(tt.total_labels(totals, specs, params.metrics), ["view", "entity"], "left")
    write_table(labelled, paths["totals"], ["view"])
    dates = hol.holiday_dates(holidays, params.holiday_documents, params.calendar_start, params.last_grid_date)
    write_table(tt.timetable_cells(slots, specs, dates, params), paths["timetable"], ["view"])
    publish(spark, version)
    return paths
