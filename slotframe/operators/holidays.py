"""Holiday extraction from academic calendar page text, for any number of documents.

Pages are joined per document in a chosen page order, split into lines, and every line is
read with column expressions. Month headings carry forward with a window over the lines of
one document. All work is keyed by ``doc_id``; a document's own lines are the largest unit
that meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotframe import settings
from slotframe.functions import scalars

# A year: exactly four ASCII digits not touching a letter, digit or underscore.
YEAR_PATTERN = r"(?<![\p{L}\p{N}_])[0-9]{4}(?![\p{L}\p{N}_])"
# What stands between a line's first '(' and the next ')', if anything.
NAME_PATTERN = r"\(([^)]*)\)"
DIGITS_PATTERN = r"[0-9]+"


def _months() -> Column:
    return F.array(*[F.lit(m) for m in settings.MONTH_NAMES])


def _month_abbreviations() -> Column:
    return F.array(*[F.lit(m) for m in settings.MONTH_ABBREVIATIONS])


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per document page; repeated page rows are identical copies. ``row_number``
    drops copies within each input partition before the shuffle, without a sort-based
    aggregate over the page text."""
    first = Window.partitionBy("doc_id", "page_no").orderBy("page_no")
    return pages.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") == 1).drop("_copy")


def select_pages(pages: DataFrame, page_numbers: Sequence[int] | None = None) -> DataFrame:
    """Per document, the text of the listed pages in list order joined with nothing between.

    ``None`` takes every page in page order. Repeated page rows count once; null or absent
    pages add nothing. Documents with no listed non-null page give no row.
    """
    distinct = distinct_pages(pages.where(F.col("text").isNotNull()))
    if page_numbers is None:
        ordered = distinct.withColumn("_order", F.col("page_no"))
    else:
        listed = F.array(*[F.lit(int(p)) for p in page_numbers])
        ordered = distinct.withColumn("_order", F.array_position(listed, F.col("page_no"))).where(F.col("_order") > 0)
    parts = F.array_sort(F.collect_list(F.struct(F.col("_order").alias("o"), F.col("text").alias("t"))))
    return ordered.groupBy("doc_id").agg(F.array_join(F.transform(parts, lambda p: p["t"]), "").alias("text"))


def document_year(text) -> Column:
    """The first standalone four-digit number of a text, as an integer; null when none."""
    found = F.regexp_extract(F.col(text) if isinstance(text, str) else text, YEAR_PATTERN, 0)
    return F.when(found != "", found.cast("int"))


def document_lines(docs: DataFrame) -> DataFrame:
    """Split each document's text into trimmed lines with the month heading in force.

    ``docs`` has ``doc_id`` and ``text``; other columns, such as ``year``, are kept.
    A line exactly equal to an English month name sets the month for itself and the lines
    after it, across page breaks.
    """
    extra = [c for c in docs.columns if c not in ("doc_id", "text")]
    lines = docs.select(
        "doc_id", *extra, F.posexplode(F.split(F.col("text"), "\n", -1)).alias("line_no", "_raw")
    ).select("doc_id", *extra, F.col("line_no").cast("int").alias("line_no"), scalars.strip_ws("_raw").alias("line"))
    heading = F.when(F.col("line").isin(*settings.MONTH_NAMES), F.col("line"))
    so_far = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.withColumn("month", F.last(heading, ignorenulls=True).over(so_far))


def documents_with_year(pages: DataFrame, page_numbers: Sequence[int] | None) -> DataFrame:
    """Selected text and its year per document."""
    docs = select_pages(pages, page_numbers)
    return docs.withColumn("year", document_year("text"))


def _real_date(year: Column, month_no: Column, day: Column) -> Column:
    """The date, or null when the day does not exist in that month (or an input is null)."""
    first = F.make_date(year, month_no, F.lit(1))
    ok = year.isNotNull() & (year >= 1) & month_no.isNotNull() & (month_no >= 1) & day.isNotNull() & (day >= 1)
    safe_first = F.when(ok, first)
    return F.when(ok & (day <= F.dayofmonth(F.last_day(safe_first))), F.date_add(safe_first, day - 1))


def _holiday_name(line: str) -> Column:
    """The name in parentheses, empty for '()' and null without a pair of them."""
    return F.when(F.col(line).rlike(NAME_PATTERN), F.regexp_extract(line, NAME_PATTERN, 1))


def _holiday_line_parts(lines: DataFrame) -> DataFrame:
    """General-holiday lines with their name, first day, date and the reason they fail."""
    runs = F.regexp_extract_all(F.col("line"), F.lit(DIGITS_PATTERN), 0)
    month_no = F.array_position(_months(), F.col("month")).cast("int")
    first_day = F.try_element_at(F.col("_runs"), F.lit(1)).try_cast("int")
    parsed = (
        lines.where(F.col("line").contains(settings.GENERAL_HOLIDAY_MARKER))
        .withColumn("description", _holiday_name("line"))
        .withColumn("_runs", runs)
        .withColumn("date", _real_date(F.col("year"), F.when(month_no > 0, month_no), first_day))
    )
    reason = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("month").isNull(), "no_month")
        .when(F.col("description").isNull(), "no_name")
        .when(F.size("_runs") == 0, "no_day")
        .when(F.col("date").isNull(), "bad_date")
    )
    return parsed.withColumn("reason", reason)


def general_holiday_lines(lines: DataFrame) -> DataFrame:
    """Counting general-holiday lines: ``doc_id, line_no, description, date``."""
    return (
        _holiday_line_parts(lines)
        .where(F.col("reason").isNull())
        .select("doc_id", "line_no", "description", "date")
    )


def unparsed_holiday_lines(lines: DataFrame) -> DataFrame:
    """General-holiday lines that yield no holiday, with the first reason."""
    return (
        _holiday_line_parts(lines)
        .where(F.col("reason").isNotNull())
        .select("doc_id", "line_no", "line", "reason")
    )


def general_holiday_days(lines: DataFrame) -> DataFrame:
    """Every day number of every general-holiday line that has a year, month and name."""
    month_no = F.array_position(_months(), F.col("month")).cast("int")
    qualifying = lines.where(
        F.col("line").contains(settings.GENERAL_HOLIDAY_MARKER)
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & _holiday_name("line").isNotNull()
    )
    runs = qualifying.select(
        "doc_id", "line_no", "year",
        _holiday_name("line").alias("description"),
        month_no.alias("_month_no"),
        F.posexplode(F.regexp_extract_all(F.col("line"), F.lit(DIGITS_PATTERN), 0)).alias("_pos", "_run"),
    )
    day = F.col("_run").try_cast("int")
    return runs.select(
        "doc_id", "line_no",
        (F.col("_pos") + 1).cast("int").alias("run_no"),
        "description",
        day.alias("day"),
        _real_date(F.col("year"), F.col("_month_no"), day).alias("date"),
    )


def class_suspensions(lines: DataFrame) -> DataFrame:
    """Class suspension days from lines such as '21 - 23 October: No classes (sports day)'.

    The part before the first '(' is read; ' - ' closes up to '-'. The name lies between the
    first ':' and the next; the first two space-separated words are the day part and the
    month (first three letters, any case). A range gives one row per day named name1,
    name2, ...; it stops at its end day, reversed ranges and days not in the month give none.
    """
    head = F.replace(F.substring_index(F.col("line"), "(", 1), F.lit(" - "), F.lit("-"))
    words = F.split(F.replace(F.col("_head"), F.lit(":"), F.lit("")), " ", -1)
    candidates = (
        lines.where(
            ~F.col("line").contains(settings.GENERAL_HOLIDAY_MARKER)
            & F.col("line").contains(settings.SUSPENSION_MARKER)
            & F.col("line").contains(":")
            & F.col("year").isNotNull()
        )
        .withColumn("_head", head)
        .where(F.col("_head").contains(":"))
        .withColumn("_name", scalars.strip_ws(F.split_part(F.col("_head"), F.lit(":"), F.lit(2))))
        .withColumn("_words", words)
        .withColumn("_day_part", F.try_element_at(F.col("_words"), F.lit(1)))
        .withColumn("_month_word", F.try_element_at(F.col("_words"), F.lit(2)))
    )
    month_no = F.array_position(_month_abbreviations(), F.lower(F.substring(F.col("_month_word"), 1, 3))).cast("int")
    single = F.col("_day_part").rlike(r"^[0-9]+$")
    ranged = F.col("_day_part").rlike(r"^[0-9]+-[0-9]+$")
    first_day = F.when(single, F.col("_day_part").try_cast("int")).when(
        ranged, F.split_part(F.col("_day_part"), F.lit("-"), F.lit(1)).try_cast("int")
    )
    last_day = F.when(single, F.col("_day_part").try_cast("int")).when(
        ranged, F.split_part(F.col("_day_part"), F.lit("-"), F.lit(2)).try_cast("int")
    )
    # Days past 31 never exist, so the generated range is bounded by the month length.
    days = F.when(
        (F.col("_first") <= F.col("_last")) & (F.col("_first") <= 31),
        F.sequence(F.col("_first"), F.least(F.col("_last"), F.lit(31))),
    )
    expanded = (
        candidates.withColumn("_month_no", F.when(F.length("_month_word") >= 3, month_no))
        .withColumn("_ranged", ranged)
        .withColumn("_first", first_day)
        .withColumn("_last", last_day)
        .where(F.col("_month_no") > 0)
        .select(
            "doc_id", "line_no", "year", "_month_no", "_name", "_ranged", "_first",
            F.explode(days).alias("_day"),
        )
    )
    description = F.when(
        F.col("_ranged"), F.concat(F.col("_name"), (F.col("_day") - F.col("_first") + 1).cast("string"))
    ).otherwise(F.col("_name"))
    return (
        expanded.select(
            "doc_id", "line_no", description.alias("description"),
            _real_date(F.col("year"), F.col("_month_no"), F.col("_day")).alias("date"),
        )
        .where(F.col("date").isNotNull())
    )


def holiday_table(entries: DataFrame) -> DataFrame:
    """One row per document and description: the last counting line wins."""
    return entries.groupBy("doc_id", "description").agg(F.max_by("date", "line_no").alias("date"))


def holiday_calendar(
    pages: DataFrame,
    page_numbers: Sequence[int] | None = settings.TimetableSettings.holiday_pages,
    include_suspensions: bool = False,
) -> DataFrame:
    """Calendar pages to a dated holiday table ``doc_id, description, date``."""
    lines = document_lines(documents_with_year(pages, page_numbers))
    entries = general_holiday_lines(lines)
    if include_suspensions:
        entries = entries.unionByName(class_suspensions(lines))
    return holiday_table(entries)


def holiday_dates(holidays: DataFrame, documents: Sequence[int] | None, first_day, last_day) -> DataFrame:
    """Distinct holiday dates of the chosen documents between two dates.

    At most one row per day of that span, so the result has a fixed bound and can be
    broadcast to every task that masks a timetable.
    """
    chosen = holidays if documents is None else holidays.where(F.col("doc_id").isin(*documents))
    return (
        chosen.where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
        .select("date")
        .distinct()
    )


def distinct_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates per document with their ascending position.

    A document holds at most a few hundred distinct dates, so one window per document
    is bounded.
    """
    dates = holidays.select("doc_id", "date").where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("doc_id").orderBy("date")
    return dates.withColumn("position", F.row_number().over(w))


def document_years(pages: DataFrame, page_numbers: Sequence[int]) -> DataFrame:
    """Year of each document from its selected pages and from all its pages."""
    selected = documents_with_year(pages, page_numbers).select("doc_id", F.col("year").alias("year_selected"))
    whole = documents_with_year(pages, None).select("doc_id", F.col("year").alias("year_all"))
    ids = pages.select("doc_id").distinct()
    return ids.join(selected, "doc_id", "left").join(whole, "doc_id", "left")
