"""Worked examples on small hand-built tables, including awkward rows.

The bookings, names and calendar text here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotframe import settings
from slotframe.functions import scalars
from slotframe.operators import bookings as bk
from slotframe.operators import holidays as hol
from slotframe.operators import slots as sl
from slotframe.operators import timetable as tt
from slotframe.plans import timetables as plans
from slotframe.sources.tables import BOOKINGS_SCHEMA, CALENDAR_PAGES_SCHEMA, VIEW_TEMPLATES_SCHEMA

STAFF_TEMPLATE = "[Start]-[End]\n[Venue]\n[Module]\n[Task]\n[Gp]\n[Subject]"
VENUE_TEMPLATE = "[Start]-[End]\n[Module]\n[Task]\n[Gp]\n[Staff]\n[Subject]"

PAGE_2 = (
    "Academic Calendar 2023\nSeptember\n4 Semester begins\n30 General holiday (Harvest Day)\n"
    "October\n2 General holiday (Founders Day)\n"
)
PAGE_3 = (
    "16 - 18 October: No classes (study break)\n23 General holiday (Autumn Day)\n"
    "9 November: No classes for graduation (all day)\nDecember\n22 General holiday (Winter Holiday)\n"
    "25-26 General holiday (Winter Holiday)\nJanuary\n1 General holiday (New Year)\n"
)


def hm(text: str | None) -> int | None:
    if text is None:
        return None
    h, m = text.split(":")
    return int(h) * 60 + int(m)


def booking(row_no, date, start, end, staff, venue, task, students, source="dept/a.xlsx", subject="Maths"):
    day = dt.date.fromisoformat(date) if date else None
    return (
        source, row_no, day, hm(start), hm(end), day.strftime("%a") if day else None,
        subject if day else None, "M1" if day else None, task, "A" if day else None,
        venue, staff, students, dt.datetime(2023, 8, 1, 9, 0),
    )


EXAMPLE_ROWS = [
    booking(1, "2023-09-04", "08:30", "12:15", "Lee", "R101", "Lecture", "30"),
    booking(2, "2023-09-04", "11:00", "11:50", "Lee", "R102", "Lab", "25"),
    booking(3, "2023-09-04", "12:00", "14:00", "Chan", "R101", None, "40"),
    booking(4, "2023-09-03", "09:00", "11:00", "Chan", "R102", "Lab", "10"),
    booking(5, "2023-10-02", "14:00", "15:30", "Lee", "R101", "Lecture", "15"),
    booking(6, "2023-09-08", "09:00", "10:20", None, "R102", "Exam", "20"),
    booking(7, "2023-09-08", "13:00", "14:00", "Chan", None, "Visit", "35"),
    booking(8, "2023-08-30", "09:00", "12:00", "Lee", "R101", "Induction", "12"),
    booking(9, "2024-02-01", "15:00", "17:45", "Chan", "R101", "Lab", "18"),
    booking(10, "2024-02-02", "09:00", "10:00", "Lee", "R102", "Lab", "22"),
    booking(11, None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def example(spark):
    bookings = spark.createDataFrame(EXAMPLE_ROWS + [EXAMPLE_ROWS[1]], BOOKINGS_SCHEMA)
    templates = spark.createDataFrame(
        [("Staff", STAFF_TEMPLATE, None), ("Venue", VENUE_TEMPLATE, "(Students)")], VIEW_TEMPLATES_SCHEMA
    )
    pages = spark.createDataFrame(
        [(1, 0, "Founded 1999\n"), (1, 1, "Contents\n"), (1, 2, PAGE_2), (1, 3, PAGE_3), (1, 3, PAGE_3)],
        CALENDAR_PAGES_SCHEMA,
    )
    return bookings, templates, pages


def test_totals_follow_latest_row_per_slot(example):
    bookings, templates, pages = example
    parts = plans.build_parts(bookings, templates, pages)
    totals = {(r.view, r.entity): (r.total_hours, r.total_students) for r in parts.totals.collect()}
    assert totals == {
        ("Staff", "Lee"): (6, None),
        ("Staff", "Chan"): (7, None),
        ("Venue", "R101"): (13, 115),
        ("Venue", "R102"): (5, 77),
    }


def test_cells_are_dense_masked_and_classified(example):
    bookings, templates, pages = example
    cells = plans.build_parts(bookings, templates, pages).cells
    counts = {(r.view, r.status): r["count"] for r in cells.groupBy("view", "status").count().collect()}
    assert counts == {
        ("Staff", "public_holiday"): 104, ("Staff", "booking"): 4, ("Staff", "empty"): 508,
        ("Venue", "public_holiday"): 104, ("Venue", "booking"): 5, ("Venue", "empty"): 507,
    }
    lee = cells.where((F.col("entity") == "Lee") & (F.col("date") == dt.date(2023, 9, 4))).collect()
    am = [r for r in lee if r.session == "AM"][0]
    assert am.detail == "11:00-11:50\nR102\nM1\nLab\nA\nMaths"
    assert float(am.hours) == 0.83
    assert (am.date_label, am.week, am.day) == ("04-Sep-2023", 1, "Mon")
    chan = cells.where(
        (F.col("entity") == "Chan") & (F.col("date") == dt.date(2023, 9, 4)) & (F.col("session") == "PM")
    ).first()
    assert chan.detail == "12:00-14:00\nR101\nM1\n\nA\nMaths"
    holiday = cells.where((F.col("entity") == "Lee") & (F.col("date") == dt.date(2023, 10, 2))).collect()
    assert {(r.detail, r.hours, r.status) for r in holiday} == {("PH", None, "public_holiday")}


def test_slots_outside_calendar_are_returned(example, spark):
    bookings, templates, pages = example
    parts = plans.build_parts(bookings, templates, pages)
    outside = tt.slots_outside_calendar(parts.slots, settings.TimetableSettings()).collect()
    assert {(r.view, r.date, r.session) for r in outside} == {
        ("Staff", dt.date(2023, 8, 30), "AM"), ("Venue", dt.date(2023, 8, 30), "AM"),
    }


def test_holiday_document(example):
    _, _, pages = example
    plain = {(r.description, r.date) for r in hol.holiday_calendar(pages, [2, 3]).collect()}
    assert plain == {
        ("Harvest Day", dt.date(2023, 9, 30)),
        ("Founders Day", dt.date(2023, 10, 2)),
        ("Autumn Day", dt.date(2023, 10, 23)),
        ("Winter Holiday", dt.date(2023, 12, 25)),
        ("New Year", dt.date(2023, 1, 1)),
    }
    with_suspensions = {(r.description, r.date) for r in hol.holiday_calendar(pages, [2, 3], True).collect()}
    assert with_suspensions - plain == {
        ("No classes1", dt.date(2023, 10, 16)),
        ("No classes2", dt.date(2023, 10, 17)),
        ("No classes3", dt.date(2023, 10, 18)),
        ("No classes for graduation", dt.date(2023, 11, 9)),
    }
    every_page = {r.date.year for r in hol.holiday_calendar(pages, None).collect()}
    assert every_page == {1999}


def test_page_without_trailing_newline_runs_into_next(spark):
    pages = spark.createDataFrame(
        [(5, 2, "Academic Calendar 2023\nSeptember\n1 x\nOctober"), (5, 3, "2 General holiday (Joined)\n")],
        CALENDAR_PAGES_SCHEMA,
    )
    lines = hol.document_lines(hol.documents_with_year(pages, [2, 3]))
    texts = [r.line for r in lines.orderBy("line_no").collect()]
    assert "October2 General holiday (Joined)" in texts
    # The joined line no longer names a month, so the holiday falls under September.
    assert {(r.description, r.date) for r in hol.holiday_calendar(pages).collect()} == {
        ("Joined", dt.date(2023, 9, 2))
    }


def test_holiday_lines_that_fail(spark):
    text = (
        "Calendar 2023\n5 General holiday (Too early)\nSeptember\n31 General holiday (X)\n"
        "3 General holiday Quiet Day\nGeneral holiday (No day)\n4 General holiday ()\n"
        "29-31 December: No classes (x)\n18-16 October: No classes (y)\n"
    )
    pages = spark.createDataFrame([(7, 2, text)], CALENDAR_PAGES_SCHEMA)
    lines = hol.document_lines(hol.documents_with_year(pages, [2]))
    reasons = {r.line: r.reason for r in hol.unparsed_holiday_lines(lines).collect()}
    assert reasons == {
        "5 General holiday (Too early)": "no_month",
        "31 General holiday (X)": "bad_date",
        "3 General holiday Quiet Day": "no_name",
        "General holiday (No day)": "no_day",
    }
    # Empty parentheses name a holiday without a name, which still counts.
    holidays = hol.holiday_calendar(pages, [2])
    assert [(r.description, r.date) for r in holidays.collect()] == [("", dt.date(2023, 9, 4))]
    masked = hol.holiday_dates(holidays, [7], dt.date(2023, 9, 1), dt.date(2023, 9, 30))
    assert [r.date for r in masked.collect()] == [dt.date(2023, 9, 4)]
    suspended = {(r.description, r.date) for r in hol.class_suspensions(lines).collect()}
    assert suspended == {
        ("No classes1", dt.date(2023, 12, 29)),
        ("No classes2", dt.date(2023, 12, 30)),
        ("No classes3", dt.date(2023, 12, 31)),
    }


def test_document_without_year_gives_nothing(spark):
    pages = spark.createDataFrame([(8, 2, "September\n4 General holiday (A)\n"), (8, 3, None)], CALENDAR_PAGES_SCHEMA)
    assert hol.holiday_calendar(pages).count() == 0
    years = hol.document_years(pages, [2, 3]).collect()
    assert [(r.doc_id, r.year_selected, r.year_all) for r in years] == [(8, None, None)]


def test_year_must_stand_alone(spark):
    df = spark.createDataFrame([("ab2023 12345 x_2020 2019/20",), ("none here",), ("1999\n",)], "text string")
    assert [r.y for r in df.select(hol.document_year("text").alias("y")).collect()] == [2019, None, 1999]


def test_scalar_rules(spark):
    rows = [("08:30", "12:15"), ("09:00", "09:20"), ("23:00", "01:00"), ("00:00", "11:59"), ("12:00", "12:00")]
    df = spark.createDataFrame([(hm(a), hm(b)) for a, b in rows], "s int, e int")
    got = df.select(
        scalars.duration_hours("s", "e").cast("double").alias("h"), scalars.session_of("s").alias("p")
    ).collect()
    assert [(r.h, r.p) for r in got] == [(3.75, "AM"), (0.33, "AM"), (-22.0, "PM"), (11.98, "AM"), (0.0, "PM")]


@pytest.mark.parametrize("typed, expected", [
    ("12", 12), (" 25 ", 25), ("+7", 7), ("-3", -3), ("", None), ("n/a", None), ("TBC", None),
    ("30+", None), ("1,200", None), ("12.0", None), (None, None), ("99999999999", None), (" 40\t", 40),
])
def test_head_counts(spark, typed, expected):
    df = spark.createDataFrame([(typed,)], "s string")
    assert df.select(scalars.parse_head_count("s").alias("n")).first().n == expected


def test_template_is_filled_in_one_pass(spark):
    df = spark.createDataFrame(
        [("[Staff]", "1", dt.date(2023, 9, 4), None, 510)], "Task string, Gp string, Date date, Staff string, Start int"
    )
    available = set(df.columns)
    got = df.select(
        scalars.render_template("[Task]/[Nope]", available).alias("a"),
        scalars.render_template("[Gp] [Date] [Task]", available).alias("b"),
        scalars.render_template("[[Start]] [Staff]", available).alias("c"),
    ).first()
    assert (got.a, got.b, got.c) == ("[Staff]/[Nope]", "1 2023-09-04 [Staff]", "[08:30] ")


def test_week_numbers(spark):
    dates = [dt.date(2023, 8, 31), dt.date(2023, 9, 2), dt.date(2023, 9, 7), dt.date(2023, 9, 8), dt.date(2022, 1, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r.w for r in df.select(scalars.week_number("d", dt.date(2023, 9, 1)).alias("w")).collect()]
    assert got == [0, 1, 1, 2, 0]


def test_session_calendar(spark):
    cal = tt.session_calendar(spark, dt.date(2023, 9, 1), dt.date(2024, 12, 1))
    assert cal.count() == 914
    last = cal.orderBy(F.col("date").desc(), F.col("session").desc()).first()
    assert (last.date, last.session, last.week) == (dt.date(2024, 11, 30), "PM", 66)
    default = tt.session_calendar(spark, dt.date(2023, 9, 1))
    assert default.count() == 730
    assert default.agg(F.max("date")).first()[0] == dt.date(2024, 8, 30)


def test_twenty_minute_bookings_truncate_to_zero(spark):
    rows = [booking(i, f"2023-09-0{i}", "09:00", "09:20", "Ng", None, "Lab", None) for i in range(4, 7)]
    rows.append(booking(9, None, None, None, None, None, None, None))
    bookings = spark.createDataFrame(rows, BOOKINGS_SCHEMA)
    specs = [sl.ViewSpec("Staff", STAFF_TEMPLATE)]
    slots = sl.booking_slots(bk.valid_bookings(bookings), specs)
    total = tt.entity_totals(slots, specs).first()
    assert (total.entity, total.total_hours, total.total_students) == ("Ng", 0, None)


def test_missing_header_columns(spark):
    files = spark.createDataFrame(
        [("a.xlsx", ["Subject", "Start", "End", "Date", "Weekday", "Module", "Venue ", "Staff", "Remarks"])],
        "source string, header array<string>",
    )
    assert sorted(r.missing_column for r in bk.missing_columns(files).collect()) == ["Gp", "Task", "Venue"]


def test_any_entity_name_gets_labels(spark):
    totals = spark.createDataFrame(
        [("Venue", "Lab (East)", 3, 10), ("Venue", "B:1", -2, 0), ("Staff", "Dr. A", 5, None)],
        "view string, entity string, total_hours bigint, total_students bigint",
    )
    specs = [sl.ViewSpec("Staff", STAFF_TEMPLATE), sl.ViewSpec("Venue", VENUE_TEMPLATE, "Students")]
    labels = {r.label for r in tt.total_labels(totals, specs).collect()}
    assert labels == {
        "Lab (East)(Hours:3)", "Lab (East)(Student Number:10)", "B:1(Hours:-2)", "B:1(Student Number:0)",
        "Dr. A(Hours:5)",
    }


def test_classify_cells(spark):
    df = spark.createDataFrame([("PH",), ("L",), ("09:00-10:00",), (None,)], "detail string")
    assert [r.s for r in df.select(tt.classify("detail").alias("s")).collect()] == [
        "public_holiday", "leave", "booking", "empty",
    ]


@pytest.mark.parametrize("cutoff, rows", [(dt.date(2030, 1, 1), 914), (dt.date(2020, 1, 1), 0)])
def test_cutoff_is_a_date_comparison(example, cutoff, rows):
    bookings, templates, pages = example
    params = settings.TimetableSettings(cutoff=cutoff)
    cells = plans.build_parts(bookings, templates, pages, params, ["Staff"]).cells
    assert cells.where(F.col("entity") == "Lee").count() == rows


def test_footer_and_repeats(spark):
    rows = list(EXAMPLE_ROWS) + [EXAMPLE_ROWS[-1], EXAMPLE_ROWS[0]]
    bookings = spark.createDataFrame(rows, BOOKINGS_SCHEMA)
    assert bk.drop_footer(bookings).count() == 11
    assert bk.valid_bookings(bookings).count() == 10
    lacking = booking(4, None, "09:00", None, "Lee", "R1", None, None, source="dept/b.xlsx")
    footer = booking(5, "2023-09-04", "09:00", "10:00", "Lee", "R1", None, None, source="dept/b.xlsx")
    more = spark.createDataFrame([lacking, footer], BOOKINGS_SCHEMA)
    rejects = bk.rejected_bookings(bookings.unionByName(more)).collect()
    assert [(r.source, r.row_no, sorted(r.missing)) for r in rejects] == [("dept/b.xlsx", 4, ["Date", "End"])]


def test_select_required_lists_every_missing_column(spark):
    df = spark.createDataFrame([("a.xlsx", 1, "x")], "source string, row_no bigint, Subject string")
    with pytest.raises(ValueError, match="Start, End, Task"):
        bk.select_required(df)
    kept = bk.select_required(df, ["Subject"], views=["Subject"])
    assert kept.columns == ["source", "row_no", "Subject"]


def test_fill_blanks_touches_text_columns_only(spark):
    df = spark.createDataFrame([(None, None, None)], "Task string, Gp string, Start int")
    row = bk.fill_blanks(df, ["Task", "Start"]).first()
    assert (row.Task, row.Gp, row.Start) == ("", None, None)


def test_named_timetable_steps(spark):
    cells = spark.createDataFrame(
        [
            ("Staff", "Lee", dt.date(2023, 9, 3), "AM", "x", 1.0, 3),
            ("Staff", "Lee", dt.date(2023, 9, 4), "PM", "y", 2.0, None),
            ("Staff", "Lee", dt.date(2023, 9, 4), "AM", None, None, None),
            ("Staff", "Lee", dt.date(2024, 2, 2), "AM", "z", 1.5, 4),
        ],
        "view string, entity string, date date, session string, detail string, hours double, students int",
    )
    holidays = spark.createDataFrame([(dt.date(2024, 2, 2),), (dt.date(2024, 2, 2),)], "date date")
    masked = {(r.date, r.session): (r.detail, r.hours, r.students) for r in tt.mask_days(cells, holidays, ["Sun"]).collect()}
    assert masked[(dt.date(2023, 9, 3), "AM")] == ("PH", None, None)
    assert masked[(dt.date(2024, 2, 2), "AM")] == ("PH", None, None)
    assert masked[(dt.date(2023, 9, 4), "PM")] == ("y", 2.0, None)
    assert tt.up_to(cells, dt.date(2024, 2, 1)).count() == 3
    ordered = [(r.date, r.session) for r in tt.in_slot_order(cells).collect()]
    assert ordered[1:3] == [(dt.date(2023, 9, 4), "AM"), (dt.date(2023, 9, 4), "PM")]
    params = settings.TimetableSettings(calendar_start=dt.date(2023, 9, 4), calendar_end=dt.date(2024, 2, 2))
    assert tt.inside_calendar(cells, params).count() == 2
    assert bk.drop_unassigned(cells.withColumnRenamed("detail", "Staff"), "Staff").count() == 3
