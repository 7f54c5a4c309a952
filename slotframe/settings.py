"""Default parameters of a timetable run.

Every value here can be overridden by the keyword arguments of the functions that use it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Columns every booking sheet must carry, in the order they are checked.
REQUIRED_COLUMNS = ("Subject", "Start", "End", "Task", "Date", "Weekday", "Module", "Gp", "Venue", "Staff")

# Views built by default when no template table says otherwise.
DEFAULT_VIEWS = ("Staff", "Venue")

# English month names; a calendar line equal to one of them is a month heading.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Three-letter English month abbreviations, lower case, for suspension lines.
MONTH_ABBREVIATIONS = tuple(name[:3].lower() for name in MONTH_NAMES)

# Default names of the two statistics, hours and head count, in header labels such as 'R101(Hours:13)'.
METRICS = ("Hours", "Student Number")

# Cell values and classes of a timetable.
PUBLIC_HOLIDAY_MARK = "PH"
LEAVE_MARK = "L"
STATUS_PUBLIC_HOLIDAY = "public_holiday"
STATUS_LEAVE = "leave"
STATUS_BOOKING = "booking"
STATUS_EMPTY = "empty"

# Sessions: a booking starting before noon (minute 720) is a morning booking.
NOON_MINUTE = 720
SESSIONS = ("AM", "PM")

# Marker text of calendar lines.
GENERAL_HOLIDAY_MARKER = "General holiday"
SUSPENSION_MARKER = "classes"


@dataclass(frozen=True)
class TimetableSettings:
    """Parameters of a timetable build.

    The calendar runs from ``calendar_start`` up to, not including, ``calendar_end``;
    the published grid stops after both sessions of ``cutoff``.
    """

    calendar_start: dt.date = dt.date(2023, 9, 1)
    calendar_end: dt.date = dt.date(2024, 12, 1)
    cutoff: dt.date = dt.date(2024, 2, 1)
    weekend_days: tuple[str, ...] = ("Sun",)
    holiday_pages: tuple[int, ...] = (2, 3)
    holiday_documents: tuple[int, ...] = (1,)
    include_suspensions: bool = False
    views: tuple[str, ...] | None = None
    metrics: tuple[str, str] = METRICS

    @property
    def last_grid_date(self) -> dt.date:
        """Last date shown in the grid: the cut-off, or the calendar's last day if earlier."""
        return min(self.cutoff, self.calendar_end - dt.timedelta(days=1))
