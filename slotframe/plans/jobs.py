"""Runnable jobs: each takes a session and the folder holding the stored tables.

``base_dir`` holds ``bookings``, ``booking_files``, ``calendar_pages`` and
``view_templates`` as Parquet. Jobs that write results put them under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe import settings
from slotframe.operators import attendance
from slotframe.operators import bookings as bk
from slotframe.operators import holidays as hol
from slotframe.operators import imputation as imp
from slotframe.operators import make_up, modules, names
from slotframe.operators import reports as rp
from slotframe.operators import rooms, rules
from slotframe.operators.resubmissions import resubmitted_files as resubmitted
from slotframe.operators import sketches as sk
from slotframe.operators import slots as sl
from slotframe.operators import timetable as tt
from slotframe.operators import versions
from slotframe.plans import timetables as plans
from slotframe.session import job_dir
from slotframe.sinks import grids
from slotframe.sinks.timetable_files import LEADING_COLUMNS, file_timetables
from slotframe.sources import workbooks
from slotframe.sinks.tables import new_version, publish, read_back, write_table, write_views
from slotframe.sources import tables as src

DEFAULTS = settings.TimetableSettings()
SLOT_VIEWS = list(settings.DEFAULT_VIEWS)


def _bookings(spark, base_dir):
    return src.read_bookings(spark, base_dir)


def _valid(spark, base_dir):
    return bk.valid_bookings(_bookings(spark, base_dir))


def _specs(spark, base_dir, views=None):
    return sl.view_specs(src.read_view_templates(spark, base_dir), views)


def _usable(spark, base_dir):
    return bk.usable_rows(_bookings(spark, base_dir))


def _slots(spark, base_dir, views=SLOT_VIEWS):
    return sl.booking_slots(_usable(spark, base_dir), _specs(spark, base_dir, views))


def _measures(spark, base_dir, views=SLOT_VIEWS):
    """Winning slots without descriptions, for jobs that only count, sum or order them."""
    return sl.slot_measures(_usable(spark, base_dir), _specs(spark, base_dir, views))


def _parts(spark, base_dir, views=None, params=DEFAULTS):
    return plans.build_parts(
        _bookings(spark, base_dir),
        src.read_view_templates(spark, base_dir),
        src.read_calendar_pages(spark, base_dir),
        params,
        views,
    )


def _lines(spark, base_dir, pages=DEFAULTS.holiday_pages):
    return hol.document_lines(hol.documents_with_year(src.read_calendar_pages(spark, base_dir), pages))


# Cleaning and audit -------------------------------------------------------------------


def load_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean bookings and the rejected rows; return the clean table as written."""
    raw = _bookings(spark, base_dir)
    out = new_version(job_dir(spark, "load_bookings"))
    write_table(bk.rejected_bookings(raw), f"{out}/rejects")
    write_table(bk.valid_bookings(raw), f"{out}/bookings")
    publish(spark, out)
    return read_back(spark, f"{out}/bookings", src.BOOKINGS_SCHEMA)


def drop_footer(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.drop_footer(_bookings(spark, base_dir))


def distinct_booking_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.distinct_rows(_bookings(spark, base_dir))


def audit_booking_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the header audit and return it as written."""
    found = bk.missing_columns(src.read_booking_files(spark, base_dir))
    path = new_version(job_dir(spark, "audit_booking_headers"))
    write_table(found, path)
    publish(spark, path)
    return spark.read.parquet(path).select("source", "missing_column")


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    files = src.read_booking_files(spark, base_dir)
    return rp.ingest_summary(_bookings(spark, base_dir), files, bk.missing_columns(files))


# Calendar documents -------------------------------------------------------------------


def holiday_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return hol.holiday_calendar(src.read_calendar_pages(spark, base_dir), DEFAULTS.holiday_pages)


def holiday_calendar_with_suspensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return hol.holiday_calendar(src.read_calendar_pages(spark, base_dir), DEFAULTS.holiday_pages, True)


def holiday_calendar_all_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return hol.holiday_calendar(src.read_calendar_pages(spark, base_dir), None)


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir).select("doc_id", "line_no", "line", "month")


def general_holiday_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return hol.general_holiday_days(_lines(spark, base_dir))


def class_suspensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return hol.class_suspensions(_lines(spark, base_dir))


def document_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return hol.document_years(src.read_calendar_pages(spark, base_dir), DEFAULTS.holiday_pages)


def selected_pages_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages 3 then 2 of each document: the list order decides, not the page order."""
    return hol.select_pages(src.read_calendar_pages(spark, base_dir), [3, 2])


def distinct_holiday_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return hol.distinct_holiday_dates(holiday_calendar(spark, base_dir))


def unparsed_holiday_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return hol.unparsed_holiday_lines(_lines(spark, base_dir))


# Slots and timetables -----------------------------------------------------------------


def booking_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return _slots(spark, base_dir)


def booking_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.booking_measures(_valid(spark, base_dir), DEFAULTS.calendar_start)


def entity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    specs = _specs(spark, base_dir, SLOT_VIEWS)
    return tt.entity_totals(sl.slot_measures(_usable(spark, base_dir), specs), specs)


def staff_timetable(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parts(spark, base_dir, ["Staff"]).cells


def venue_timetable(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parts(spark, base_dir, ["Venue"]).cells


def all_timetables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parts(spark, base_dir).cells


def build_timetables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole run: audit headers, set aside rejected rows, extract holidays, build every
    view's timetable and totals, and write them all; returns the timetable as written."""
    paths = plans.run_timetables(
        _bookings(spark, base_dir),
        src.read_booking_files(spark, base_dir),
        src.read_view_templates(spark, base_dir),
        src.read_calendar_pages(spark, base_dir),
        job_dir(spark, "build_timetables"),
        DEFAULTS,
    )
    return read_back(spark, paths["timetable"], tt.CELL_SCHEMA, tt.CELL_COLUMNS)


def write_timetable_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every view's timetable as a table partitioned by view; return it read back."""
    cells = _parts(spark, base_dir).cells
    path = write_views(cells, job_dir(spark, "write_timetable_views", "timetable"))
    return read_back(spark, path, tt.CELL_SCHEMA, tt.CELL_COLUMNS)


def total_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    specs = _specs(spark, base_dir, SLOT_VIEWS)
    totals = tt.entity_totals(sl.slot_measures(_usable(spark, base_dir), specs), specs)
    return tt.total_labels(totals, specs)


def entity_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.entity_order(_usable(spark, base_dir), SLOT_VIEWS)


def slots_outside_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return tt.slots_outside_calendar(_measures(spark, base_dir), DEFAULTS)


# Reports ------------------------------------------------------------------------------


def slot_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.slot_conflicts(_usable(spark, base_dir), SLOT_VIEWS)


def hidden_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = _parts(spark, base_dir, SLOT_VIEWS)
    return rp.hidden_bookings(parts.slots, parts.holiday_dates, DEFAULTS)


def _days(spark: SparkSession, base_dir: str, params=DEFAULTS) -> DataFrame:
    """One row per grid day, with labels and whether it is masked."""
    holidays = plans.holidays_for(src.read_calendar_pages(spark, base_dir), params)
    dates = hol.holiday_dates(holidays, params.holiday_documents, params.calendar_start, params.last_grid_date)
    return tt.grid_days(spark, dates, params)


def _shown(spark: SparkSession, base_dir: str, views=None):
    """Winners (without descriptions) and the per-day grid table: what the reports on shown
    cells need, without the dense grid."""
    return _measures(spark, base_dir, views), _days(spark, base_dir)


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells per view, entity and status, counted without building the dense timetable."""
    return rp.status_summary_from_slots(*_shown(spark, base_dir))


def weekly_entity_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    slots, days = _shown(spark, base_dir)
    return rp.weekly_entity_hours(rp.booked_cells(slots, days))


def monthly_entity_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.monthly_entity_hours(_measures(spark, base_dir))


def entity_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.utilisation_from_slots(*_shown(spark, base_dir))


def free_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    # What fills a booked session is not shown, so the grid is built without descriptions.
    slots = _measures(spark, base_dir, None).withColumn("detail", F.lit(None).cast("string"))
    specs = _specs(spark, base_dir)
    return rp.free_slots(tt.dense_cells(tt.entity_timetables(slots, specs, DEFAULTS), _days(spark, base_dir), DEFAULTS))


def venue_weekly_head_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    slots, days = _shown(spark, base_dir, ["Venue"])
    return rp.weekly_head_counts(rp.booked_cells(slots, days))


def staff_venue_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.staff_venue_pairs(_valid(spark, base_dir))


def entity_first_last_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.entity_first_last_dates(_measures(spark, base_dir))


def top_entities_by_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.top_entities_by_hours(_measures(spark, base_dir), 10)


def busiest_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    slots, days = _shown(spark, base_dir)
    return rp.busiest_sessions(rp.booked_cells(slots, days), 20)


def _named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-footer rows naming a person or a room (copies kept)."""
    named = F.col("Staff").isNotNull() | F.col("Venue").isNotNull()
    return bk.rows_where(_bookings(spark, base_dir), named)


def distinct_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.distinct_entities(_named(spark, base_dir), SLOT_VIEWS)


def slot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.slot_keys(_valid(spark, base_dir))


def slot_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.slot_positions(_measures(spark, base_dir))


def invalid_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.invalid_durations(_valid(spark, base_dir))


def bad_head_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counted = bk.rows_where(_bookings(spark, base_dir), F.col("Students").isNotNull())
    return rp.bad_head_counts(bk.distinct_rows(counted))


def weekday_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.weekday_mismatches(_valid(spark, base_dir))


def entity_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.entity_name_variants(bk.distinct_rows(_named(spark, base_dir)), SLOT_VIEWS)


def overlapping_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and rooms booked into overlapping times on one day, across sessions and files."""
    return rp.overlapping_bookings(_valid(spark, base_dir), SLOT_VIEWS)


def late_loaded_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.late_loaded_bookings(_valid(spark, base_dir))


def file_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings that each new version of a file added and dropped."""
    return versions.file_version_changes(_bookings(spark, base_dir), _valid(spark, base_dir))


def resubmitted_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that share at least half of the smaller one's bookings, whatever their names."""
    return resubmitted(_valid(spark, base_dir))


def timetable_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which booking held each person's and room's session, from when until when."""
    return versions.timetable_history(_usable(spark, base_dir), SLOT_VIEWS)


def holder_at_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which booking held each person's and room's session when it began, and which does now."""
    return versions.holder_at_start(_usable(spark, base_dir), SLOT_VIEWS)


def likely_same_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and rooms entered under two names that differ by one typing error."""
    return names.one_error_apart(names.name_counts(_valid(spark, base_dir), SLOT_VIEWS))


def best_compatible_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each person and day the bookings that they can really attend."""
    return attendance.best_compatible_bookings(_valid(spark, base_dir))


def rooms_for_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A free, large enough room for as many overridden room bookings as possible."""
    return rooms.rooms_for_conflicts(_usable(spark, base_dir))


def peak_rooms_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's greatest number of rooms in use at once, when and for how long."""
    return rooms.peak_rooms_in_use(_usable(spark, base_dir))


def common_free_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each module's teachers are free in each working session."""
    return modules.common_free_sessions(_usable(spark, base_dir), _days(spark, base_dir), DEFAULTS)


def booking_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly classes with the weeks they miss, and whether a holiday explains them."""
    holidays = plans.holidays_for(src.read_calendar_pages(spark, base_dir), DEFAULTS)
    last = DEFAULTS.calendar_end - dt.timedelta(days=1)
    dates = hol.holiday_dates(holidays, DEFAULTS.holiday_documents, DEFAULTS.calendar_start, last)
    # At most one row per calendar day.
    return modules.booking_series(_usable(spark, base_dir), sorted(r.date for r in dates.collect()), DEFAULTS)


def column_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules that nearly all bookings keep; the bookings that break them are written beside them."""
    out = new_version(job_dir(spark, "column_rules"))
    write_table(rules.coded_columns(_valid(spark, base_dir)), f"{out}/coded")
    coded = spark.read.parquet(f"{out}/coded")
    found = rules.find_rules(coded)
    if found:
        write_table(rules.rule_breakers(coded, list(found)), f"{out}/breakers", ["deciding", "decided"])
    publish(spark, out)
    return rules.rule_table(coded, found)


def make_up_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """A free later session for each class lost to a weekend day or holiday of the calendar."""
    params = dataclasses.replace(DEFAULTS, cutoff=DEFAULTS.calendar_end)
    return make_up.make_up_plan(_usable(spark, base_dir), _days(spark, base_dir, params), params)


# Approximate --------------------------------------------------------------------------


def approx_distinct_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return sk.approx_distinct_entities(_named(spark, base_dir), SLOT_VIEWS)


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sk.approx_quantiles(_measures(spark, base_dir))


def head_count_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room bookings without a readable head count, with a predicted one and its basis."""
    return imp.impute_head_counts(_valid(spark, base_dir))


def approx_top_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    return sk.frequent_values(_valid(spark, base_dir), "Venue", 0.01, "venue")


# Wide grids ---------------------------------------------------------------------------


def _wide(spark: SparkSession, base_dir: str, view: str) -> DataFrame:
    parts = _parts(spark, base_dir, [view])
    return grids.wide_timetable(parts.cells, sl.entity_order(parts.usable, [view]), parts.specs)


def staff_timetable_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-person grid: a row per session, a description and an hours column per person."""
    return _wide(spark, base_dir, "Staff")


def venue_timetable_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-room grid with description, hours and head-count columns per room."""
    return _wide(spark, base_dir, "Venue")


def booked_grid_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the grid of booked slots as CSV, a folder per view; return its rows as read back."""
    usable = _usable(spark, base_dir)
    specs = _specs(spark, base_dir, SLOT_VIEWS)
    grid = grids.booked_grid(sl.booking_slots(usable, specs), sl.entity_order(usable, SLOT_VIEWS), specs)
    path = job_dir(spark, "booked_grid_csv", uuid.uuid4().hex)
    grids.write_csv(grid, path)
    return grids.read_csv(grid, path)


def _parsed_workbooks(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Parse all stored workbooks once and write the result, and the unreadable files, under ``root``."""
    stored = spark.read.parquet(src.table_path(base_dir, "workbooks")).select(
        F.col("path").alias("source"), "content", F.col("modified_at").alias("loaded_at")
    )
    workbooks.parse_workbooks(stored).write.parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    parsed.where("error is not null").select("source", "error").write.parquet(f"{root}/unreadable")
    return parsed


def read_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking rows of all stored workbooks. Next to them the run writes the header manifest and
    the list of unreadable files."""
    root = job_dir(spark, "read_workbooks", uuid.uuid4().hex)
    parsed = _parsed_workbooks(spark, base_dir, root)
    workbooks.header_manifest(parsed).write.parquet(f"{root}/headers")
    return workbooks.booking_rows(parsed)


def workbook_timetables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn every stored booking workbook into a timetable workbook and write them as a table of
    files, beside the list of unreadable ones; returns the written cells from column 5 on."""
    out = new_version(job_dir(spark, "workbook_timetables"))
    rows = workbooks.booking_rows(_parsed_workbooks(spark, base_dir, out))
    write_table(file_timetables(rows, _specs(spark, base_dir, SLOT_VIEWS), _days(spark, base_dir), DEFAULTS), f"{out}/files")
    publish(spark, out)
    cells = workbooks.workbook_cells(spark.read.parquet(f"{out}/files"))
    return cells.where((F.col("sheet_column") > len(LEADING_COLUMNS)) & (F.col("value") != settings.PUBLIC_HOLIDAY_MARK))
