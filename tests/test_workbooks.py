"""Workbook ingest on small invented .xlsx files built here byte by byte."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from slotframe.operators import bookings as bk
from slotframe.operators import slots as sl
from slotframe.plans import jobs
from slotframe.plans.timetables import build_parts
from slotframe.settings import TimetableSettings
from slotframe.sources.tables import read_calendar_pages, read_view_templates

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _book(path: str, sheet_name: str, shared: list[str], rows_xml: str, date1904: bool = False) -> None:
    workbook = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}">'
        + (f'<workbookPr date1904="1"/>' if date1904 else "")
        + f'<sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>'
    )
    rels = (
        f'<Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId8" Type="{RELS}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId7" Type="{RELS}/worksheet" Target="/xl/worksheets/sheet1.xml"/>'
        "</Relationships>"
    )
    styles = (
        f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="170" formatCode="[$-409]d\\-mmm\\-yy"/></numFmts>'
        '<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="20"/><xf numFmtId="2"/></cellXfs></styleSheet>'
    )
    strings = f'<sst xmlns="{MAIN}">' + "".join(
        f"<si><r><t>{s[:2]}</t></r><r><t xml:space=\"preserve\">{s[2:]}</t></r></si>" for s in shared
    ) + "</sst>"
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", strings)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')


def test_timetable_files_hold_each_files_own_timetable(spark, small_dir):
    """Every written cell is where the ordinary timetable of that file's rows alone puts it."""
    params = TimetableSettings()
    rows = jobs.read_workbooks(spark, small_dir)
    written = {}
    for r in jobs.workbook_timetables(spark, small_dir).collect():
        written.setdefault(r.path, {})[r.sheet, r.sheet_row, r.sheet_column] = r.value
    with_bookings = {r.source for r in bk.usable_rows(rows).select("source").distinct().collect()}
    assert written.keys() == with_bookings and len(with_bookings) > 2
    for path in sorted(with_bookings)[:2]:
        own = rows.where(F.col("source") == path)
        parts = build_parts(own, read_view_templates(spark, small_dir), read_calendar_pages(spark, small_dir), params, ["Staff", "Venue"])
        place = {(r.view, r.entity): r.position for r in sl.entity_order(parts.usable, ["Staff", "Venue"]).collect()}
        want = {}

        def put(view, row, column, value):
            if value is not None:
                want[view, row, column] = value if isinstance(value, str) else f"{float(value):g}"

        for c in parts.cells.collect():
            width = 3 if c.view == "Venue" else 2
            column = 5 + (place[c.view, c.entity] - 1) * width
            put(c.view, 1, column, c.entity)
            put(c.view, 1, column + 1, c.total_hours)
            put(c.view, 1, column + 2, c.total_students)
            if c.status == "booking":
                row = 2 + 2 * (c.date - params.calendar_start).days + (c.session == "PM")
                for i, value in enumerate((c.detail, c.hours, c.students)):
                    put(c.view, row, column + i, value)
        assert written[path] == {k: v for k, v in want.items() if v != ""}
