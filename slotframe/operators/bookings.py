"""Cleaning of raw booking rows: footers, exact repeats, rows lacking a date or time.

Rows are identified by ``(source, row_no)``; copies of a row are identical in every column.
Every step keys on that pair, so work spreads evenly even when one file holds a large share
of all rows, and the steps share one hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotframe import settings

ROW_KEY = ["source", "row_no"]
WHEN_COLUMNS = ("Date", "Start", "End")


def footer_rows(bookings: DataFrame) -> DataFrame:
    """``(source, row_no)`` of each file's footer: its greatest row number.

    A partial aggregate per input partition reduces each file to one row before the
    shuffle, so a very large file costs no more than a small one here.
    """
    return bookings.groupBy("source").agg(F.max("row_no").alias("row_no"))


def drop_footer(bookings: DataFrame) -> DataFrame:
    """Every row except each file's footer; all copies of a footer go, other copies stay.

    Footers, one short row per file, go to the bookings; the bookings themselves do not move.
    """
    return bookings.join(F.broadcast(footer_rows(bookings)), ROW_KEY, "left_anti")


def distinct_rows(bookings: DataFrame) -> DataFrame:
    """One row per ``(source, row_no)``; copies are identical, so this equals a full-row
    distinct while hashing only the two key columns.

    ``row_number() == 1`` plans as a group limit on both sides of the shuffle, which drops
    copies within each input partition before anything moves and avoids the sort-based
    aggregate that ``dropDuplicates`` needs for text columns.
    """
    first = Window.partitionBy(*ROW_KEY).orderBy("row_no")
    return bookings.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") == 1).drop("_copy")


def has_when(df: DataFrame | None = None) -> Column:
    """True when Date, Start and End are all present."""
    return F.col("Date").isNotNull() & F.col("Start").isNotNull() & F.col("End").isNotNull()


def footers_where(bookings: DataFrame, condition: Column) -> DataFrame:
    """Footers whose row meets ``condition``: the only footers that a filter on the same
    condition does not already remove.

    Found by the same per-file partial aggregate as the footers themselves. Footers are
    mostly empty rows, so these are usually few.
    """
    per_file = bookings.groupBy("source").agg(
        F.max("row_no").alias("row_no"), F.max_by(condition, F.col("row_no")).alias("_meets")
    )
    return per_file.where(F.col("_meets")).select(*ROW_KEY)


def rows_where(bookings: DataFrame, condition: Column) -> DataFrame:
    """Rows meeting ``condition``, without footers (copies kept): the same rows as
    filtering ``drop_footer(bookings)``, with a smaller join that leaves the bookings in place."""
    return bookings.where(condition).join(F.broadcast(footers_where(bookings, condition)), ROW_KEY, "left_anti")


def dated_footers(bookings: DataFrame) -> DataFrame:
    """Footers that carry a date and both times."""
    return footers_where(bookings, has_when())


def usable_rows(bookings: DataFrame) -> DataFrame:
    """Rows with a date and both times, without footers; exact copies are still there.

    Steps that pick one booking per slot can take these directly: copies tie and give
    the same answer, so the full rows need not be shuffled to remove them first.
    """
    return rows_where(bookings, has_when())


def valid_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings that take part in a timetable: no footers, repeats once, with a date and
    both times. Values are kept exactly as stored."""
    return distinct_rows(usable_rows(bookings))


def rejected_bookings(bookings: DataFrame) -> DataFrame:
    """Distinct non-footer rows lacking Date, Start or End, with the names of the missing ones."""
    missing = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in WHEN_COLUMNS
    ]))
    lacking = bookings.where(~has_when()).select(*ROW_KEY, *WHEN_COLUMNS).distinct()
    return (
        lacking.join(F.broadcast(footer_rows(bookings)), ROW_KEY, "left_anti")
        .select(*ROW_KEY, missing.alias("missing"))
    )


def missing_columns(booking_files: DataFrame, required: Sequence[str] = settings.REQUIRED_COLUMNS) -> DataFrame:
    """One row per file and required column absent from its header (exact, case-sensitive)."""
    required_array = F.array(*[F.lit(c) for c in required])
    return booking_files.select(
        "source",
        F.explode(F.array_except(required_array, F.coalesce(F.col("header"), F.array().cast("array<string>")))).alias("missing_column"),
    )


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise if the table lacks any of the named columns, listing all of them."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"missing required columns: {', '.join(absent)}")


def select_required(
    bookings: DataFrame,
    required: Sequence[str] = settings.REQUIRED_COLUMNS,
    views: Sequence[str] = (),
    keep: Sequence[str] = ("source", "row_no"),
) -> DataFrame:
    """Keep the key columns, the required columns and any view column not among them."""
    names = list(dict.fromkeys([*keep, *required, *views]))
    require_columns(bookings, names)
    return bookings.select(*names)


def drop_unassigned(bookings: DataFrame, view: str) -> DataFrame:
    """Rows whose view column is set; a row without one still counts in other views."""
    return bookings.where(F.col(view).isNotNull())


def fill_blanks(bookings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in the given text columns by the empty string."""
    text = [c for c, t in bookings.dtypes if c in set(columns) and t == "string"]
    return bookings.na.fill("", text)
