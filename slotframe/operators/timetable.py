"""Calendar-aligned timetables built from winning booking slots.

The canonical result is the long ``cells`` table: one row per view, entity and calendar
session up to the cut-off. It is generated per entity with ``explode(sequence(...))``
rather than a join against the calendar, and each entity's totals ride along from the
totals aggregate, so the only join on the large side is the one that places winners.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotframe import settings
from slotframe.functions import scalars
from slotframe.operators.slots import SLOT_KEY, ViewSpec
from slotframe.operators.spread import spread

CELL_SCHEMA = T.StructType([
    T.StructField("view", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("date_label", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("day", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("hours", T.DecimalType(6, 2)),
    T.StructField("students", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_hours", T.LongType()),
    T.StructField("total_students", T.LongType()),
])
CELL_COLUMNS = CELL_SCHEMA.fieldNames()


def calendar_columns(date_col, start: dt.date):
    """Label, week and weekday columns derived from a date."""
    return [
        scalars.date_label(date_col).alias("date_label"),
        scalars.week_number(date_col, start).alias("week"),
        scalars.day_name(date_col).alias("day"),
    ]


def session_calendar(spark: SparkSession, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Every day from ``start`` up to, not including, ``end`` (365 days when no end), twice:
    'AM' then 'PM', with display label, academic week and weekday.

    Its size is fixed by the dates given (two rows per day), not by any data.
    """
    end = end or start + dt.timedelta(days=365)
    last = end - dt.timedelta(days=1)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last))).alias("date")
    ) if last >= start else spark.range(0).select(F.lit(start).alias("date"))
    return days.select(
        "date",
        F.explode(F.array(*[F.lit(s) for s in settings.SESSIONS])).alias("session"),
        *calendar_columns(F.col("date"), start),
    ).select("date", "date_label", "session", "week", "day")


def total_columns(specs: Sequence[ViewSpec]):
    """Aggregates giving an entity's totals, and the projections that finish them."""
    counted = [s.view for s in specs if s.count_column]
    sums = [F.sum("hours").alias("_hours"), F.sum("students").alias("_students")]
    students = (
        F.when(F.col("view").isin(*counted), F.coalesce(F.col("_students"), F.lit(0)))
        if counted else F.lit(None)
    )
    finish = [
        F.col("_hours").cast("bigint").alias("total_hours"),
        students.cast("bigint").alias("total_students"),
    ]
    return sums, finish


def entity_totals(slots: DataFrame, specs: Sequence[ViewSpec], keys: Sequence[str] = ("view", "entity")) -> DataFrame:
    """Per view and entity: exact sum of hours truncated toward zero, and the sum of head
    counts (0 when all are null) for views with a count column, else null.

    Totals cover every date: inside or outside the calendar, masked or after the cut-off.
    """
    sums, finish = total_columns(specs)
    return slots.groupBy(*keys).agg(*sums).select(*keys, *finish)


def total_labels(totals: DataFrame, specs: Sequence[ViewSpec], metrics: Sequence[str] = settings.METRICS) -> DataFrame:
    """Header labels with totals: '<entity>(Hours:<n>)' for every entity and
    '<entity>(Student Number:<n>)' for views with a count column. ``metrics`` names the two."""
    hours, students = metrics
    counted = [s.view for s in specs if s.count_column]
    metrics = F.array(
        F.struct(F.lit(hours).alias("metric"), F.col("total_hours").alias("total")),
        F.struct(
            F.lit(students).alias("metric"),
            F.when(F.col("view").isin(*counted) if counted else F.lit(False), F.col("total_students")).alias("total"),
        ),
    )
    rows = totals.select("view", "entity", F.explode(metrics).alias("_m")).where(
        (F.col("_m.metric") == hours)
        | (F.col("view").isin(*counted) if counted else F.lit(False))
    )
    return rows.select(
        "view", "entity", F.col("_m.metric").alias("metric"), F.col("_m.total").cast("bigint").alias("total"),
        scalars.total_label(F.col("entity"), F.col("_m.metric"), F.col("_m.total")).alias("label"),
    )


def classify(detail_col) -> "F.Column":
    """Class of a cell from what it shows: 'PH' is a public holiday, 'L' leave, any other
    value a booking, nothing empty."""
    d = F.col(detail_col) if isinstance(detail_col, str) else detail_col
    return (
        F.when(d == settings.PUBLIC_HOLIDAY_MARK, F.lit(settings.STATUS_PUBLIC_HOLIDAY))
        .when(d == settings.LEAVE_MARK, F.lit(settings.STATUS_LEAVE))
        .when(d.isNotNull(), F.lit(settings.STATUS_BOOKING))
        .otherwise(F.lit(settings.STATUS_EMPTY))
    )


def is_weekend(date_col, weekend_days) -> "F.Column":
    """True on the named weekdays ('Sun', 'Sat', ...)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return scalars.day_name(d).isin(*weekend_days)


def mask_days(cells: DataFrame, holiday_dates: DataFrame, weekend_days) -> DataFrame:
    """Mark every cell of a weekend day or holiday date 'PH', booked or not, clearing its
    hours and head count. ``holiday_dates`` must be bounded (one row per date at most)."""
    marked = F.broadcast(holiday_dates.select("date").distinct().withColumn("_holiday", F.lit(True)))
    joined = cells.join(marked, "date", "left")
    masked = F.col("_holiday").isNotNull() | is_weekend("date", weekend_days)
    return joined.select(
        *[
            F.when(masked, F.lit(settings.PUBLIC_HOLIDAY_MARK)).otherwise(F.col(c)).alias(c) if c == "detail"
            else F.when(~masked, F.col(c)).alias(c) if c in ("hours", "students")
            else F.col(c)
            for c in cells.columns
        ]
    )


def up_to(cells: DataFrame, cutoff) -> DataFrame:
    """Cells up to and including both sessions of the cut-off date."""
    return cells.where(F.col("date") <= F.lit(cutoff))


def calendar_date(params: settings.TimetableSettings) -> "F.Column":
    """True for dates from the calendar start up to, not including, the calendar end."""
    last = params.calendar_end - dt.timedelta(days=1)
    return F.col("date").between(F.lit(params.calendar_start), F.lit(last))


def session_number(first: dt.date) -> "F.Column":
    """Number of a slot's session, counting every AM and PM from 0 on the day ``first``."""
    sessions = F.array(*[F.lit(s) for s in settings.SESSIONS])
    position = F.array_position(sessions, F.col("session")).cast("int")
    return F.datediff("date", F.lit(first)) * len(settings.SESSIONS) + position - 1


def numbered_session(number, first: dt.date) -> tuple["F.Column", "F.Column"]:
    """Date and session of a session number."""
    n, in_day = F.col(number), len(settings.SESSIONS)
    sessions = F.array(*[F.lit(s) for s in settings.SESSIONS])
    return F.date_add(F.lit(first), F.floor(n / in_day).cast("int")), F.element_at(sessions, n % in_day + 1)


def inside_calendar(slots: DataFrame, params: settings.TimetableSettings) -> DataFrame:
    """Slots whose date is a calendar date."""
    return slots.where(calendar_date(params))


def in_slot_order(df: DataFrame) -> DataFrame:
    """Rows ordered by date, morning before afternoon (never by the display label)."""
    return df.orderBy(F.col("date"), scalars.session_rank("session"))


def grid_days(spark: SparkSession, holiday_dates: DataFrame, params: settings.TimetableSettings) -> DataFrame:
    """One row per grid day: display label, week, weekday, and whether the day is masked
    (a weekend day or a holiday date)."""
    first, last = params.calendar_start, params.last_grid_date
    if last < first:
        dates = spark.range(0).select(F.lit(first).alias("date"))
    else:
        dates = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    holidays = holiday_dates.select("date").distinct().withColumn("_holiday", F.lit(True))
    labelled = dates.join(holidays, "date", "left").select(
        "date", *calendar_columns(F.col("date"), params.calendar_start),
        (F.col("_holiday").isNotNull() | is_weekend("date", params.weekend_days)).alias("_masked"),
    )
    return labelled


def entity_timetables(slots: DataFrame, specs: Sequence[ViewSpec], params: settings.TimetableSettings) -> DataFrame:
    """One row per entity: its totals, and as ``booked`` its winners inside the grid, at most one
    per grid session. Slots that carry the ``month`` by which they lie together are gathered by month
    where they are, and only then moved to their entity."""
    first, last = params.calendar_start, params.last_grid_date
    winner = F.struct(session_number(first).alias("number"), "detail", "hours", "students")
    sums, finish = total_columns(specs)
    booked = F.collect_list(F.when(F.col("date").between(F.lit(first), F.lit(last)), winner)).alias("booked")
    if "month" not in slots.columns:
        return slots.groupBy("view", "entity").agg(*sums, booked).select("view", "entity", *finish, "booked")
    months = slots.groupBy("view", "entity", "month").agg(*sums, booked)
    whole = [F.sum("_hours").alias("_hours"), F.sum("_students").alias("_students"), F.flatten(F.collect_list("booked")).alias("booked")]
    return spread(months, "view", "entity").groupBy("view", "entity").agg(*whole).select("view", "entity", *finish, "booked")


def dense_cells(entities: DataFrame, days: DataFrame, params: settings.TimetableSettings, keys: Sequence[str] = ()) -> DataFrame:
    """A cell for every entity and grid session: its winner, 'PH' on masked days, or nothing.

    ``days`` are the grid's days with labels and mask (broadcast); ``keys`` are columns that both
    tables have and that say which days count for an entity.
    """
    in_day = len(settings.SESSIONS)
    length = max(0, (params.last_grid_date - params.calendar_start).days + 1) * in_day
    numbers = F.sequence(F.lit(0), F.lit(length - 1)) if length else F.array().cast("array<int>")
    # Places in ``booked`` stand as negative numbers beside the numbers of the free sessions, so
    # the entity's row is unfolded by plain numbers and a winner is found by its place.
    taken = F.when(F.size("booked") > 0, F.sequence(-F.size("booked"), F.lit(-1))).otherwise(F.array().cast("array<int>"))
    places = F.explode(F.concat(taken, F.array_except(numbers, F.col("booked.number")))).alias("_place")
    winner = F.when(F.col("_place") < 0, F.get("booked", -F.col("_place") - 1))
    placed = entities.select("*", places).select(
        "view", "entity", "total_hours", "total_students", *keys, winner.alias("_cell"),
        F.when(F.col("_place") < 0, winner["number"]).otherwise(F.col("_place")).alias("_number"),
    )
    sessions = F.posexplode(F.array(*[F.lit(s) for s in settings.SESSIONS])).alias("_in_day", "session")
    labels = days.select("*", sessions).withColumn(
        "_number", F.datediff("date", F.lit(params.calendar_start)) * in_day + F.col("_in_day")
    )
    masked = F.col("_masked")
    status = (
        F.when(masked, F.lit(settings.STATUS_PUBLIC_HOLIDAY))
        .when(F.col("_cell").isNotNull(), F.lit(settings.STATUS_BOOKING))
        .otherwise(F.lit(settings.STATUS_EMPTY))
    )
    return placed.join(F.broadcast(labels), ["_number", *keys]).select(
        "view", "entity", "date", "date_label", "session", "week", "day",
        F.when(masked, F.lit(settings.PUBLIC_HOLIDAY_MARK)).otherwise(F.col("_cell.detail")).alias("detail"),
        F.when(~masked, F.col("_cell.hours")).cast("decimal(6,2)").alias("hours"),
        F.when(~masked, F.col("_cell.students")).cast("int").alias("students"),
        status.alias("status"),
        "total_hours", "total_students",
    )


def timetable_cells(
    slots: DataFrame,
    specs: Sequence[ViewSpec],
    holiday_dates: DataFrame,
    params: settings.TimetableSettings,
) -> DataFrame:
    """Dense, masked timetable: every entity of ``slots`` times every calendar session from
    the calendar start up to the cut-off, with the winner's detail, hours and head count,
    'PH' on weekend days and holiday dates, a status, and the entity's totals.

    Winners are moved once, to their entity's row, and the grid unfolded from it is never
    shuffled. ``holiday_dates`` has at most one row per calendar day.
    """
    days = grid_days(slots.sparkSession, holiday_dates, params)
    return dense_cells(entity_timetables(slots, specs, params), days, params)


def slots_outside_calendar(slots: DataFrame, params: settings.TimetableSettings) -> DataFrame:
    """Booked sessions of each view whose date is not a calendar date."""
    return slots.where(~calendar_date(params)).select("view", "date", "session").distinct()
