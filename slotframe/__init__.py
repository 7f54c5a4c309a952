"""Scheduling analytics on Spark: booking records to calendar-aligned timetables.

Bookings from many timetable files are cleaned, resolved to one winning booking per
person or room and session, aligned to an academic calendar whose holidays are read from
calendar page text, and reported as long tables or wide grids.
"""

__version__ = "0.1.0"
