"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they run inside the JVM and take
part in whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotframe import settings

# Characters removed from both ends of a text by ``strip_ws``: ASCII white space, the
# separators Python treats as space, and Unicode space characters such as no-break space.
_WS_CLASS = r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STRIP_PATTERN = f"^{_WS_CLASS}+|{_WS_CLASS}+$"

# A whole number as typed in a head-count cell: optional sign, ASCII digits only.
_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space, including no-break spaces and carriage returns."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def session_of(start) -> Column:
    """'AM' when the start minute is before noon, else 'PM'; only the start decides."""
    return F.when(_col(start) < settings.NOON_MINUTE, F.lit("AM")).otherwise(F.lit("PM"))


def session_rank(session) -> Column:
    """0 for 'AM' and 1 for 'PM', so that slots sort by time of day, not by text."""
    return F.when(_col(session) == "AM", F.lit(0)).otherwise(F.lit(1))


def duration_hours(start, end) -> Column:
    """End minus start in hours, rounded to two places; negative when the end is earlier.

    Whole minutes divided by 60 never fall on a rounding tie, so the result is exact.
    """
    minutes = (_col(end) - _col(start)).cast("decimal(10,0)")
    return F.round(minutes / F.lit(60), 2).cast("decimal(6,2)")


def parse_head_count(c) -> Column:
    """A head count as an integer: surrounding white space removed, then an optional sign
    and ASCII digits. Anything else ('n/a', '30+', '1,200', '12.0', '') is null."""
    text = strip_ws(c)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def is_bad_head_count(c) -> Column:
    """True for a non-null head count that does not read as a whole number."""
    return _col(c).isNotNull() & ~strip_ws(c).rlike(_INTEGER_PATTERN)


def week_number(date, start: dt.date) -> Column:
    """One-based count of seven-day periods since ``start``; 0 before it.

    Weeks begin on the start date's weekday, not on Monday.
    """
    days = F.datediff(_col(date), F.lit(start))
    return F.when(days < 0, F.lit(0)).otherwise(F.floor(days / 7).cast("int") + 1).cast("int")


def date_label(date) -> Column:
    """Display date such as '04-Sep-2023'."""
    return F.date_format(_col(date), "dd-MMM-yyyy")


def day_name(date) -> Column:
    """English three-letter weekday such as 'Mon'."""
    return F.date_format(_col(date), "EEE")


def minute_text(c) -> Column:
    """A minute of the day as 'HH:MM'."""
    m = _col(c)
    return F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), F.pmod(m, F.lit(60)))


def placeholder_value(name: str, available: set[str]) -> Column | None:
    """Text printed for a ``[name]`` placeholder, or None when no such column exists.

    Times print as HH:MM, the date as yyyy-MM-dd, and nulls as the empty string.
    """
    if name not in available:
        return None
    if name in ("Start", "End"):
        value = minute_text(name)
    elif name == "Date":
        value = F.date_format(F.col("Date"), "yyyy-MM-dd")
    else:
        value = F.col(name).cast("string")
    return F.coalesce(value, F.lit(""))


def template_columns(template: str) -> list[str]:
    """Column names referenced by ``[Column]`` placeholders, in order of appearance."""
    return [m.group(1) for m in re.finditer(r"\[([^\[\]]*)\]", template)]


def render_template(template: str, available: set[str]) -> Column:
    """Fill each ``[Column]`` placeholder of a description template in a single pass.

    A placeholder naming a column that is not available stays as written; a value that
    itself contains ``[Other]`` is never expanded again.
    """
    parts: list[Column] = []
    for piece in re.split(r"(\[[^\[\]]*\])", template):
        if not piece:
            continue
        value = None
        if piece.startswith("[") and piece.endswith("]"):
            value = placeholder_value(piece[1:-1], available)
        parts.append(value if value is not None else F.lit(piece))
    if not parts:
        return F.lit("")
    return F.concat(*parts)


def slot_key(date, session) -> Column:
    """Pack a slot as text, e.g. '2023-09-04 00:00:00|AM'."""
    return F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(" 00:00:00|"), _col(session))


def slot_key_time(key) -> Column:
    """The timestamp (no time zone) in front of the '|' of a packed slot key."""
    return F.to_timestamp_ntz(F.split_part(_col(key), F.lit("|"), F.lit(1)))


def slot_key_session(key) -> Column:
    """The session after the '|' of a packed slot key."""
    return F.split_part(_col(key), F.lit("|"), F.lit(2))


def total_label(entity, metric, total) -> Column:
    """Header label carrying a total, e.g. 'R101(Hours:13)'; any entity name is allowed."""
    return F.concat(_col(entity), F.lit("("), _col(metric), F.lit(":"), _col(total).cast("string"), F.lit(")"))


def strip_one_paren_pair(name: str | None) -> str | None:
    """'(Students)' becomes 'Students'; other names are returned as they are."""
    if name is None:
        return None
    if len(name) >= 2 and name.startswith("(") and name.endswith(")"):
        return name[1:-1]
    return name
