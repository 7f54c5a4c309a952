"""Reports over bookings, winning slots and timetable cells.

All are aggregations or filters keyed by entity or slot. A window keyed by view alone runs
only over bounded inputs: top-k ranks (a group limit keeps k rows per view in each
partition before the shuffle) and booked slots (at most two per day spanned).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotframe import settings
from slotframe.functions import scalars
from slotframe.operators.bookings import ROW_KEY
from slotframe.operators.ranking import dense_position, prior_max


def hidden_bookings(slots: DataFrame, holiday_dates: DataFrame, params: settings.TimetableSettings) -> DataFrame:
    """Winning bookings shown as 'PH' because they fall on a weekend day or a holiday."""
    first, last = params.calendar_start, params.last_grid_date
    marked = F.broadcast(holiday_dates.select("date").withColumn("_holiday", F.lit(True)))
    in_grid = slots.where(F.col("date").between(F.lit(first), F.lit(last))).join(marked, "date", "left")
    weekend = scalars.day_name(F.col("date")).isin(*params.weekend_days)
    return (
        in_grid.where(weekend | F.col("_holiday").isNotNull())
        .select(
            "view", "entity", "date", "session", "detail", "hours",
            F.when(weekend, F.lit("weekend")).otherwise(F.lit("holiday")).alias("reason"),
        )
    )


def status_summary(cells: DataFrame) -> DataFrame:
    """Number of cells per view, entity and status."""
    return cells.groupBy("view", "entity", "status").agg(F.count(F.lit(1)).alias("cells"))


def weekly_entity_hours(cells: DataFrame) -> DataFrame:
    """Booked sessions and exact hours per view, entity and academic week, as shown."""
    return (
        cells.where(F.col("status") == settings.STATUS_BOOKING)
        .groupBy("view", "entity", "week")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("hours").cast("decimal(12,2)").alias("hours"))
    )


def monthly_entity_hours(slots: DataFrame) -> DataFrame:
    """Winning sessions and exact hours per view, entity and calendar month, all dates."""
    return (
        slots.groupBy("view", "entity", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("hours").cast("decimal(12,2)").alias("hours"))
    )


def entity_utilisation(cells: DataFrame) -> DataFrame:
    """Share of working (unmasked) sessions in which each entity is booked."""
    counts = cells.groupBy("view", "entity").agg(
        F.count(F.when(F.col("status") != settings.STATUS_PUBLIC_HOLIDAY, 1)).alias("working"),
        F.count(F.when(F.col("status") == settings.STATUS_BOOKING, 1)).alias("booked"),
    )
    return counts.withColumn(
        "utilisation",
        F.when(F.col("working") > 0, F.col("booked").cast("double") / F.col("working").cast("double")),
    )


def free_slots(cells: DataFrame) -> DataFrame:
    """Working sessions with no booking, per view and entity."""
    return cells.where(F.col("status") == settings.STATUS_EMPTY).select(
        "view", "entity", "date", "session", "date_label", "week", "day"
    )


def weekly_head_counts(cells: DataFrame) -> DataFrame:
    """Booked sessions, summed and peak head count per entity and week, as shown."""
    return (
        cells.where(F.col("status") == settings.STATUS_BOOKING)
        .groupBy("entity", "week")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("students"), F.lit(0)).cast("bigint").alias("students"),
            F.max("students").cast("int").alias("peak"),
        )
    )


def staff_venue_pairs(valid: DataFrame) -> DataFrame:
    """Bookings, exact hours and date span per exact (Staff, Venue) pair; no winner chosen."""
    return (
        valid.where(F.col("Staff").isNotNull() & F.col("Venue").isNotNull())
        .groupBy(F.col("Staff").alias("staff"), F.col("Venue").alias("venue"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum(scalars.duration_hours("Start", "End")).cast("decimal(12,2)").alias("hours"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
    )


def entity_first_last_dates(slots: DataFrame) -> DataFrame:
    """First and last booked date, booked sessions and booked days per view and entity."""
    return slots.groupBy("view", "entity").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("date").alias("days"),
    )


def top_entities_by_hours(slots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities of each view with most winning hours; ties by entity name.

    The rank filter plans as a group limit before the shuffle, so each partition sends at
    most ``k`` rows per view.
    """
    sums = slots.groupBy("view", "entity").agg(F.sum("hours").cast("decimal(12,2)").alias("hours"))
    w = Window.partitionBy("view").orderBy(F.col("hours").desc(), F.col("entity").asc())
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("view", F.col("rank").cast("int").alias("rank"), "entity", "hours")
    )


def busiest_sessions(cells: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sessions per view with the most booked entities; ties by date, AM first."""
    booked = (
        cells.where(F.col("status") == settings.STATUS_BOOKING)
        .groupBy("view", "date", "session")
        .agg(F.count(F.lit(1)).alias("booked"))
    )
    w = Window.partitionBy("view").orderBy(
        F.col("booked").desc(), F.col("date").asc(), scalars.session_rank("session").asc()
    )
    return (
        booked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("view", F.col("rank").cast("int").alias("rank"), "date", "session", "booked")
    )


def distinct_entities(bookings_no_footer: DataFrame, views: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Sorted distinct non-null values of each view column, with their code-point position."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(v).alias("view"), F.col(v).alias("entity")) for v in views
    ]))
    values = (
        bookings_no_footer.select(pairs.alias("_p"))
        .select("_p.view", "_p.entity")
        .where(F.col("entity").isNotNull())
        .distinct()
    )
    return dense_position(values, ["view"], ["entity"], ranges=ranges).select("view", "entity", "position")


def slot_keys(valid: DataFrame) -> DataFrame:
    """Each booked (date, session) packed into its text key and unpacked again."""
    slots = valid.select(F.col("Date").alias("date"), scalars.session_of("Start").alias("session")).distinct()
    keyed = slots.withColumn("slot_key", scalars.slot_key(F.col("date"), F.col("session")))
    return keyed.select(
        "date", "session", "slot_key",
        scalars.slot_key_time(F.col("slot_key")).alias("key_time"),
        scalars.slot_key_session(F.col("slot_key")).alias("key_session"),
    )


def slot_positions(slots: DataFrame) -> DataFrame:
    """Position of each booked slot within its view: by date, then AM before PM.

    Distinct slots per view are bounded by twice the number of days the bookings span.
    """
    distinct = slots.select("view", "date", "session").distinct()
    w = Window.partitionBy("view").orderBy("date", scalars.session_rank("session"))
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def invalid_durations(valid: DataFrame) -> DataFrame:
    """Bookings whose end is not after their start."""
    return valid.where(F.col("End") <= F.col("Start")).select(
        *ROW_KEY, "Start", "End", scalars.duration_hours("Start", "End").alias("hours")
    )


def bad_head_counts(distinct_no_footer: DataFrame) -> DataFrame:
    """Head-count entries that do not read as a whole number."""
    return distinct_no_footer.where(scalars.is_bad_head_count("Students")).select(*ROW_KEY, "Students")


def weekday_mismatches(valid: DataFrame) -> DataFrame:
    """Bookings whose typed weekday is not exactly the date's English three-letter weekday."""
    expected = scalars.day_name(F.col("Date"))
    return valid.where(F.col("Weekday").isNotNull() & (F.col("Weekday") != expected)).select(
        *ROW_KEY, "Date", "Weekday", expected.alias("expected")
    )


def entity_name_variants(distinct_no_footer: DataFrame, views: Sequence[str]) -> DataFrame:
    """Exact names that share a trimmed, lower-cased form with another name of the view."""
    pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("view"), F.col(v).alias("variant")) for v in views]))
    counts = (
        distinct_no_footer.select(pairs.alias("_p"))
        .select("_p.view", "_p.variant")
        .where(F.col("variant").isNotNull())
        .groupBy("view", "variant")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalised", F.lower(scalars.strip_ws("variant")))
    )
    shared = Window.partitionBy("view", "normalised")
    return (
        counts.withColumn("_forms", F.count(F.lit(1)).over(shared))
        .where(F.col("_forms") > 1)
        .select("view", "normalised", "variant", "rows")
    )


def late_loaded_bookings(valid: DataFrame) -> DataFrame:
    """Bookings loaded after the session they describe had started."""
    starts_at = F.to_timestamp_ntz(F.col("Date")) + F.make_interval(mins=F.col("Start"))
    return valid.where(F.col("loaded_at") > starts_at).select(
        *ROW_KEY, "Date", "Start", "loaded_at",
        F.datediff(F.to_date(F.col("loaded_at")), F.col("Date")).alias("days_late"),
    )


def ingest_summary(bookings: DataFrame, booking_files: DataFrame, missing: DataFrame) -> DataFrame:
    """Per loaded file: rows read, repeats, footer, rejected and clean rows, missing columns.

    Every count is an aggregate keyed by file, pre-aggregated before its shuffle; the
    distinct rows are found by ``(source, row_no)``, which spreads a large file evenly.
    """
    from slotframe.operators.bookings import footer_rows, has_when

    loaded = bookings.groupBy("source").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.max("row_no").alias("footer_row_no")
    )
    footers = footer_rows(bookings).withColumn("_footer", F.lit(True))
    distinct = bookings.select(*ROW_KEY, "Date", "Start", "End").distinct().join(footers, ROW_KEY, "left")
    kinds = distinct.groupBy("source").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count(F.when(F.col("_footer").isNull() & ~has_when(), 1)).alias("rejected_rows"),
        F.count(F.when(F.col("_footer").isNull() & has_when(), 1)).alias("clean_rows"),
    )
    missing_counts = missing.groupBy("source").agg(F.count(F.lit(1)).alias("missing_columns"))
    files = booking_files.select("source", "loaded_at")
    out = files.join(loaded, "source", "left").join(kinds, "source", "left").join(missing_counts, "source", "left")
    return out.select(
        "source", "loaded_at",
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        (F.coalesce("loaded_rows", F.lit(0)) - F.coalesce("_distinct", F.lit(0))).cast("bigint").alias("repeated_rows"),
        F.col("footer_row_no").cast("bigint"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce("missing_columns", F.lit(0)).cast("bigint").alias("missing_columns"),
    )



def overlapping_bookings(valid: DataFrame, views: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Bookings of one person or room whose time overlaps an earlier-starting booking of
    the same entity on the same day, whatever their sessions or files. Each is listed with
    the earlier booking that ends last, and the minutes they share.

    The latest-row rule of the timetable keeps one booking per session, so such clashes
    never show there. Bookings whose end is not after their start take no part.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("view"), F.col(v).alias("entity")) for v in views]))
    rows = (
        valid.where(F.col("End") > F.col("Start"))
        .select(*ROW_KEY, F.col("Date").alias("date"), "Start", "End", pairs.alias("_p"))
        .select("_p.view", "_p.entity", "date", *ROW_KEY, "Start", "End")
        .where(F.col("entity").isNotNull())
    )
    latest_end = F.struct(F.col("End").alias("end"), F.col("source").alias("source"), F.col("row_no").alias("row_no"))
    with_prior = prior_max(
        rows, ["view", "entity", "date"], ["Start", "End", "source", "row_no"], latest_end, "_prior", ranges
    )
    return with_prior.where(F.col("Start") < F.col("_prior.end")).select(
        "view", "entity", "date", *ROW_KEY, "Start", "End",
        F.col("_prior.source").alias("overlaps_source"),
        F.col("_prior.row_no").alias("overlaps_row_no"),
        (F.least(F.col("End"), F.col("_prior.end")) - F.col("Start")).cast("int").alias("overlap_minutes"),
    )


def booked_cells(slots: DataFrame, days: DataFrame) -> DataFrame:
    """The cells a timetable shows as bookings, without building the dense grid: winners on
    grid days that are not masked, with the day's label, week and weekday.

    ``days`` is the per-day table of the grid (one row per day, broadcast).
    """
    shown = slots.join(F.broadcast(days.where(~F.col("_masked"))), "date")
    detail = F.col("detail") if "detail" in slots.columns else F.lit(None).cast("string")
    return shown.select(
        "view", "entity", "date", "date_label", "session", "week", "day", detail.alias("detail"), "hours", "students",
        F.lit(settings.STATUS_BOOKING).alias("status"),
    )


def status_counts(slots: DataFrame, days: DataFrame) -> DataFrame:
    """Cells per view, entity and status, as the dense timetable would count them.

    Every entity has two cells per grid day; masked days are public holidays for all, the
    booked cells are counted from the winners in one pass over them, and the rest are empty.
    """
    grid = days.agg(
        (F.count(F.lit(1)) * 2).alias("slots"),
        (F.count(F.when(F.col("_masked"), 1)) * 2).alias("masked"),
    ).select(F.struct("slots", "masked")).scalar()
    shown = slots.join(F.broadcast(days.where(~F.col("_masked")).select("date", F.lit(1).alias("_shown"))), "date", "left")
    return shown.groupBy("view", "entity").agg(F.count("_shown").alias("booked")).select(
        "view", "entity", "booked", grid["slots"].alias("slots"), grid["masked"].alias("masked")
    )


def status_summary_from_slots(slots: DataFrame, days: DataFrame) -> DataFrame:
    """``status_summary`` computed from winners and grid days."""
    counts = status_counts(slots, days)
    statuses = F.explode(F.array(
        F.struct(F.lit(settings.STATUS_PUBLIC_HOLIDAY).alias("status"), F.col("masked").alias("cells")),
        F.struct(F.lit(settings.STATUS_BOOKING).alias("status"), F.col("booked").alias("cells")),
        F.struct(
            F.lit(settings.STATUS_EMPTY).alias("status"),
            (F.col("slots") - F.col("masked") - F.col("booked")).alias("cells"),
        ),
    ))
    return (
        counts.select("view", "entity", statuses.alias("_s"))
        .select("view", "entity", "_s.status", F.col("_s.cells").cast("bigint").alias("cells"))
        .where(F.col("cells") > 0)
    )


def utilisation_from_slots(slots: DataFrame, days: DataFrame) -> DataFrame:
    """``entity_utilisation`` computed from winners and grid days."""
    counts = status_counts(slots, days)
    working = (F.col("slots") - F.col("masked")).cast("bigint")
    return counts.select(
        "view", "entity", working.alias("working"), F.col("booked").cast("bigint").alias("booked"),
        F.when(working > 0, F.col("booked").cast("double") / working.cast("double")).alias("utilisation"),
    )
