"""DataFrame-to-DataFrame operators: cleaning, slots, holidays, timetables and reports."""
