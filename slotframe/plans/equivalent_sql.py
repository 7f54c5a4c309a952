"""Plain SQL statements of what several jobs compute, for checking them with another engine.

Each constant is a standalone DuckDB query over the stored tables registered as views
under their own names (``bookings``, ``booking_files``, ``calendar_pages``,
``view_templates``). They state the rules directly, row by row, without any of the
partitioning choices of the Spark plans, and ``EQUIVALENT_SQL`` maps job names to them.
"""

from __future__ import annotations

import itertools

# White space removed around text: ASCII white space, Python's extra separators and the
# Unicode space characters (written out because RE2's \s is ASCII only).
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _head_count(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"


_HOURS = 'CAST(round(("End" - "Start") / 60.0, 2) AS DECIMAL(6,2))'
_SESSION = """CASE WHEN "Start" < 720 THEN 'AM' ELSE 'PM' END"""


def _minute(col: str) -> str:
    return f"""lpad(CAST({col} // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST({col} % 60 AS VARCHAR), 2, '0')"""


def _render(template: str) -> str:
    """Fill the placeholders of a template column with the booking's values."""
    expr = template
    for name in ("Start", "End"):
        expr = f"replace({expr}, '[{name}]', {_minute(chr(34) + name + chr(34))})"
    expr = f"""replace({expr}, '[Date]', strftime("Date", '%Y-%m-%d'))"""
    for name in ("Weekday", "Subject", "Module", "Task", "Gp", "Venue", "Staff", "Students", "source"):
        expr = f"""replace({expr}, '[{name}]', coalesce("{name}", ''))"""
    return expr


VALID_BOOKINGS_CTE = """
footers AS (SELECT source, max(row_no) AS row_no FROM bookings GROUP BY source),
no_footer AS (
  SELECT b.* FROM bookings b
  WHERE NOT EXISTS (SELECT 1 FROM footers f WHERE f.source = b.source AND f.row_no = b.row_no)
),
valid AS (
  SELECT DISTINCT * FROM no_footer
  WHERE "Date" IS NOT NULL AND "Start" IS NOT NULL AND "End" IS NOT NULL
)"""

def _slots_cte(views: tuple[str, ...]) -> str:
    """Winning booking per view, entity, date and session, for the given views."""
    entries = "\n  UNION ALL\n  ".join(
        f"""SELECT '{v}' AS view, CAST("{v}" AS VARCHAR) AS entity, * FROM valid WHERE "{v}" IS NOT NULL""" for v in views
    )
    return VALID_BOOKINGS_CTE + f""",
templates AS (SELECT view, template, CASE WHEN count_column LIKE '(%)' THEN substr(count_column, 2, length(count_column) - 2) ELSE count_column END AS count_column FROM view_templates),
entries AS (
  {entries}
),
ranked AS (
  SELECT *, {_SESSION} AS session,
    row_number() OVER (PARTITION BY view, entity, "Date", {_SESSION} ORDER BY source DESC, row_no DESC) AS rn
  FROM entries
),
slots AS (
  SELECT r.view, r.entity, r."Date" AS slot_date, r.session, r.source, r.row_no,
    {_render('t.template')} AS detail,
    {_HOURS} AS hours,
    CASE WHEN t.count_column = 'Students' THEN {_head_count('"Students"')} END AS students
  FROM ranked r JOIN templates t ON t.view = r.view
  WHERE rn = 1
),
totals AS (
  SELECT s.view, s.entity, CAST(trunc(sum(s.hours)) AS BIGINT) AS total_hours,
    CAST(CASE WHEN max(t.count_column) IS NOT NULL THEN coalesce(sum(s.students), 0) END AS BIGINT) AS total_students
  FROM slots s JOIN templates t ON t.view = s.view GROUP BY s.view, s.entity
)"""


SLOTS_CTE = _slots_cte(("Staff", "Venue"))

DROP_FOOTER_SQL = f"""WITH {VALID_BOOKINGS_CTE} SELECT * FROM no_footer"""

DISTINCT_BOOKING_ROWS_SQL = "SELECT DISTINCT * FROM bookings"

LOAD_BOOKINGS_SQL = f"""WITH {VALID_BOOKINGS_CTE} SELECT * FROM valid"""

AUDIT_BOOKING_HEADERS_SQL = """
SELECT f.source, r.col AS missing_column
FROM booking_files f,
  (SELECT unnest(['Subject', 'Start', 'End', 'Task', 'Date', 'Weekday', 'Module', 'Gp', 'Venue', 'Staff']) AS col) r
WHERE NOT list_contains(f.header, r.col)
"""

INGEST_SUMMARY_SQL = f"""
WITH {VALID_BOOKINGS_CTE},
loaded AS (SELECT source, count(*) AS loaded_rows, max(row_no) AS footer_row_no FROM bookings GROUP BY source),
dist AS (SELECT DISTINCT * FROM bookings),
kinds AS (
  SELECT d.source, count(*) AS n_distinct,
    count(*) FILTER (WHERE NOT is_footer AND NOT has_when) AS rejected_rows,
    count(*) FILTER (WHERE NOT is_footer AND has_when) AS clean_rows
  FROM (
    SELECT d.*, (d.row_no = f.row_no) AS is_footer,
      (d."Date" IS NOT NULL AND d."Start" IS NOT NULL AND d."End" IS NOT NULL) AS has_when
    FROM dist d JOIN footers f USING (source)
  ) d GROUP BY d.source
),
missing AS (
  SELECT f.source, count(*) AS n FROM booking_files f,
    (SELECT unnest(['Subject', 'Start', 'End', 'Task', 'Date', 'Weekday', 'Module', 'Gp', 'Venue', 'Staff']) AS col) r
  WHERE NOT list_contains(f.header, r.col) GROUP BY f.source
)
SELECT bf.source, bf.loaded_at,
  CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows,
  CAST(coalesce(l.loaded_rows, 0) - coalesce(k.n_distinct, 0) AS BIGINT) AS repeated_rows,
  l.footer_row_no,
  CAST(coalesce(k.rejected_rows, 0) AS BIGINT) AS rejected_rows,
  CAST(coalesce(k.clean_rows, 0) AS BIGINT) AS clean_rows,
  CAST(coalesce(m.n, 0) AS BIGINT) AS missing_columns
FROM booking_files bf
LEFT JOIN loaded l USING (source) LEFT JOIN kinds k USING (source) LEFT JOIN missing m USING (source)
"""

BOOKING_SLOTS_SQL = f"""WITH {SLOTS_CTE}
SELECT view, entity, slot_date AS date, session, source, row_no, detail, hours, students FROM slots"""

BOOKING_MEASURES_SQL = f"""WITH {VALID_BOOKINGS_CTE}
SELECT source, row_no, {_SESSION} AS session, {_HOURS} AS hours, {_head_count('"Students"')} AS students,
  CAST(CASE WHEN "Date" < DATE '2023-09-01' THEN 0 ELSE date_diff('day', DATE '2023-09-01', "Date") // 7 + 1 END AS INTEGER) AS week,
  strftime("Date", '%d-%b-%Y') AS date_label, strftime("Date", '%a') AS day
FROM valid"""

ENTITY_TOTALS_SQL = f"""WITH {SLOTS_CTE}
SELECT view, entity, total_hours, total_students FROM totals"""

TOTAL_LABELS_SQL = f"""WITH {SLOTS_CTE}
SELECT view, entity, 'Hours' AS metric, total_hours AS total, entity || '(Hours:' || CAST(total_hours AS VARCHAR) || ')' AS label FROM totals
UNION ALL
SELECT view, entity, 'Student Number', total_students, entity || '(Student Number:' || CAST(total_students AS VARCHAR) || ')' FROM totals WHERE total_students IS NOT NULL
"""

SLOT_CONFLICTS_SQL = f"""WITH {VALID_BOOKINGS_CTE},
entries AS (
  SELECT 'Staff' AS view, "Staff" AS entity, "Date" AS d, {_SESSION} AS session, source, row_no FROM valid WHERE "Staff" IS NOT NULL
  UNION ALL
  SELECT 'Venue', "Venue", "Date", {_SESSION}, source, row_no FROM valid WHERE "Venue" IS NOT NULL
),
ranked AS (
  SELECT *, first_value(source) OVER w AS winner_source, first_value(row_no) OVER w AS winner_row_no,
    row_number() OVER w AS rn
  FROM entries WINDOW w AS (PARTITION BY view, entity, d, session ORDER BY source DESC, row_no DESC)
)
SELECT view, entity, d AS date, session, source, row_no, winner_source, winner_row_no FROM ranked WHERE rn > 1"""

STAFF_VENUE_PAIRS_SQL = f"""WITH {VALID_BOOKINGS_CTE}
SELECT "Staff" AS staff, "Venue" AS venue, count(*) AS bookings, CAST(sum({_HOURS}) AS DECIMAL(12,2)) AS hours,
  min("Date") AS first_date, max("Date") AS last_date
FROM valid WHERE "Staff" IS NOT NULL AND "Venue" IS NOT NULL GROUP BY "Staff", "Venue"
"""

INVALID_DURATIONS_SQL = f"""WITH {VALID_BOOKINGS_CTE}
SELECT source, row_no, "Start", "End", {_HOURS} AS hours FROM valid WHERE "End" <= "Start"
"""

BAD_HEAD_COUNTS_SQL = f"""WITH {VALID_BOOKINGS_CTE}
SELECT DISTINCT source, row_no, "Students" FROM no_footer
WHERE "Students" IS NOT NULL AND NOT regexp_full_match({_strip('"Students"')}, '[+-]?[0-9]+')
"""

WEEKDAY_MISMATCHES_SQL = f"""WITH {VALID_BOOKINGS_CTE}
SELECT source, row_no, "Date", "Weekday", strftime("Date", '%a') AS expected FROM valid
WHERE "Weekday" IS NOT NULL AND "Weekday" <> strftime("Date", '%a')
"""

LATE_LOADED_BOOKINGS_SQL = f"""WITH {VALID_BOOKINGS_CTE}
SELECT source, row_no, "Date", "Start", loaded_at,
  CAST(date_diff('day', "Date", CAST(loaded_at AS DATE)) AS INTEGER) AS days_late
FROM valid WHERE loaded_at > CAST("Date" AS TIMESTAMP) + to_minutes(CAST("Start" AS BIGINT))
"""

ENTITY_FIRST_LAST_DATES_SQL = f"""WITH {SLOTS_CTE}
SELECT view, entity, min(slot_date) AS first_date, max(slot_date) AS last_date, count(*) AS sessions,
  count(DISTINCT slot_date) AS days
FROM slots GROUP BY view, entity"""

MONTHLY_ENTITY_HOURS_SQL = f"""WITH {SLOTS_CTE}
SELECT view, entity, CAST(date_trunc('month', slot_date) AS DATE) AS month, count(*) AS sessions,
  CAST(sum(hours) AS DECIMAL(12,2)) AS hours
FROM slots GROUP BY ALL"""

TOP_ENTITIES_BY_HOURS_SQL = f"""WITH {SLOTS_CTE},
sums AS (SELECT view, entity, CAST(sum(hours) AS DECIMAL(12,2)) AS hours FROM slots GROUP BY view, entity),
top AS (SELECT *, row_number() OVER (PARTITION BY view ORDER BY hours DESC, entity ASC) AS rank FROM sums)
SELECT view, CAST(rank AS INTEGER) AS rank, entity, hours FROM top WHERE rank <= 10"""

SLOT_KEYS_SQL = f"""WITH {VALID_BOOKINGS_CTE},
s AS (SELECT DISTINCT "Date" AS d, {_SESSION} AS session FROM valid)
SELECT d AS date, session, strftime(d, '%Y-%m-%d') || ' 00:00:00|' || session AS slot_key,
  CAST(d AS TIMESTAMP) AS key_time, session AS key_session
FROM s"""

SLOT_POSITIONS_SQL = f"""WITH {SLOTS_CTE},
s AS (SELECT DISTINCT view, slot_date, session FROM slots)
SELECT view, slot_date AS date, session,
  CAST(row_number() OVER (PARTITION BY view ORDER BY slot_date, session) AS INTEGER) AS position
FROM s"""

SLOTS_OUTSIDE_CALENDAR_SQL = f"""WITH {SLOTS_CTE}
SELECT DISTINCT view, slot_date AS date, session FROM slots
WHERE slot_date < DATE '2023-09-01' OR slot_date > DATE '2024-11-30'"""

DISTINCT_ENTITIES_SQL = f"""WITH {VALID_BOOKINGS_CTE},
v AS (
  SELECT DISTINCT 'Staff' AS view, "Staff" AS entity FROM no_footer WHERE "Staff" IS NOT NULL
  UNION
  SELECT DISTINCT 'Venue', "Venue" FROM no_footer WHERE "Venue" IS NOT NULL
)
SELECT view, entity, CAST(row_number() OVER (PARTITION BY view ORDER BY entity) AS INTEGER) AS position FROM v"""

ENTITY_ORDER_SQL = f"""WITH {VALID_BOOKINGS_CTE},
entries AS (
  SELECT 'Staff' AS view, "Staff" AS entity, "Date" AS d, {_SESSION} AS session, source, row_no FROM valid WHERE "Staff" IS NOT NULL
  UNION ALL
  SELECT 'Venue', "Venue", "Date", {_SESSION}, source, row_no FROM valid WHERE "Venue" IS NOT NULL
),
firsts AS (SELECT view, entity, min((d, session, source, row_no)) AS f FROM entries GROUP BY view, entity)
SELECT view, entity, CAST(row_number() OVER (PARTITION BY view ORDER BY f) AS INTEGER) AS position FROM firsts"""

ENTITY_NAME_VARIANTS_SQL = f"""WITH {VALID_BOOKINGS_CTE},
d AS (SELECT DISTINCT * FROM no_footer),
v AS (
  SELECT 'Staff' AS view, "Staff" AS variant, count(*) AS rows FROM d WHERE "Staff" IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'Venue', "Venue", count(*) FROM d WHERE "Venue" IS NOT NULL GROUP BY 2
),
n AS (SELECT *, lower({_strip('variant')}) AS normalised FROM v)
SELECT view, normalised, variant, rows FROM n
WHERE (view, normalised) IN (SELECT view, normalised FROM n GROUP BY ALL HAVING count(*) > 1)"""

# Calendar documents ---------------------------------------------------------------------

_MONTHS = "['January','February','March','April','May','June','July','August','September','October','November','December']"


def _doc_text(pages_filter: str, order_expr: str) -> str:
    return f"""
pages_once AS (SELECT DISTINCT doc_id, page_no, text FROM calendar_pages WHERE text IS NOT NULL),
docs AS (
  SELECT doc_id, string_agg(text, '' ORDER BY {order_expr}) AS text
  FROM pages_once WHERE {pages_filter} GROUP BY doc_id
)"""


_YEAR = r"""TRY_CAST(nullif(regexp_extract(text, '(^|[^\pL\pN_])([0-9]{4})([^\pL\pN_]|$)', 2), '') AS INTEGER)"""

def _lines_cte(pages_filter: str) -> str:
    """Trimmed lines of each document's selected text, with year and month in force."""
    return _doc_text(pages_filter, "page_no") + f""",
docs_y AS (SELECT doc_id, text, {_YEAR} AS year FROM docs),
raw_lines AS (
  SELECT doc_id, year, CAST(generate_subscripts(string_split(text, chr(10)), 1) - 1 AS INTEGER) AS line_no,
    unnest(string_split(text, chr(10))) AS raw
  FROM docs_y
),
lines AS (
  SELECT doc_id, year, line_no, line,
    last_value(CASE WHEN list_contains({_MONTHS}, line) THEN line END IGNORE NULLS)
      OVER (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month
  FROM (SELECT doc_id, year, line_no, {_strip('raw')} AS line FROM raw_lines)
)"""


LINES_CTE = _lines_cte("page_no IN (2, 3)")
ALL_PAGES_LINES_CTE = _lines_cte("TRUE")

DOCUMENT_LINES_SQL = f"WITH {LINES_CTE} SELECT doc_id, line_no, line, month FROM lines"

SELECTED_PAGES_TEXT_SQL = "WITH " + _doc_text("page_no IN (3, 2)", "CASE page_no WHEN 3 THEN 1 ELSE 2 END") + """
SELECT doc_id, text FROM docs"""

DOCUMENT_YEARS_SQL = """
WITH pages_once AS (SELECT DISTINCT doc_id, page_no, text FROM calendar_pages WHERE text IS NOT NULL),
sel AS (SELECT doc_id, string_agg(text, '' ORDER BY page_no) AS text FROM pages_once WHERE page_no IN (2, 3) GROUP BY doc_id),
alls AS (SELECT doc_id, string_agg(text, '' ORDER BY page_no) AS text FROM pages_once GROUP BY doc_id),
ids AS (SELECT DISTINCT doc_id FROM calendar_pages)
SELECT ids.doc_id,
  (SELECT """ + _YEAR + """ FROM sel WHERE sel.doc_id = ids.doc_id) AS year_selected,
  (SELECT """ + _YEAR + """ FROM alls WHERE alls.doc_id = ids.doc_id) AS year_all
FROM ids"""

_HOLIDAY_PARTS = f"""
gh AS (
  SELECT doc_id, line_no, line, year, month,
    CASE WHEN regexp_matches(line, '\\([^)]*\\)') THEN regexp_extract(line, '\\(([^)]*)\\)', 1) END AS description,
    regexp_extract_all(line, '[0-9]+') AS runs,
    list_position({_MONTHS}, month) AS month_no
  FROM lines WHERE contains(line, 'General holiday')
),
gh_dated AS (
  SELECT *, TRY_CAST(runs[1] AS INTEGER) AS first_day,
    CASE WHEN year IS NOT NULL AND month_no IS NOT NULL AND TRY_CAST(runs[1] AS INTEGER) BETWEEN 1 AND 31
      THEN TRY_CAST(make_date(year, month_no, 1) + to_days(TRY_CAST(runs[1] AS INTEGER) - 1) AS DATE) END AS cand
  FROM gh
),
gh_checked AS (
  SELECT *, CASE WHEN cand IS NOT NULL AND month(cand) = month_no THEN cand END AS hdate FROM gh_dated
),
gh_reason AS (
  SELECT *, CASE WHEN year IS NULL THEN 'no_year' WHEN month IS NULL THEN 'no_month'
    WHEN description IS NULL THEN 'no_name' WHEN len(runs) = 0 THEN 'no_day'
    WHEN hdate IS NULL THEN 'bad_date' END AS reason
  FROM gh_checked
)"""

HOLIDAY_CALENDAR_SQL = f"""WITH {LINES_CTE}, {_HOLIDAY_PARTS}
SELECT doc_id, description, arg_max(hdate, line_no) AS date FROM gh_reason WHERE reason IS NULL GROUP BY doc_id, description"""

UNPARSED_HOLIDAY_LINES_SQL = f"""WITH {LINES_CTE}, {_HOLIDAY_PARTS}
SELECT doc_id, line_no, line, reason FROM gh_reason WHERE reason IS NOT NULL"""

GENERAL_HOLIDAY_DAYS_SQL = f"""WITH {LINES_CTE}, {_HOLIDAY_PARTS},
q AS (SELECT * FROM gh_reason WHERE year IS NOT NULL AND month IS NOT NULL AND description IS NOT NULL),
r AS (SELECT doc_id, line_no, description, year, month_no, CAST(generate_subscripts(runs, 1) AS INTEGER) AS run_no, unnest(runs) AS run FROM q)
SELECT doc_id, line_no, run_no, description, TRY_CAST(run AS INTEGER) AS day,
  CASE WHEN TRY_CAST(run AS INTEGER) BETWEEN 1 AND 31
    AND month(make_date(year, month_no, 1) + to_days(TRY_CAST(run AS INTEGER) - 1)) = month_no
    THEN CAST(make_date(year, month_no, 1) + to_days(TRY_CAST(run AS INTEGER) - 1) AS DATE) END AS date
FROM r"""

# Timetables ---------------------------------------------------------------------------------

_HOLIDAY_DATES_CTE = """
holiday_rows AS (SELECT doc_id, description, arg_max(hdate, line_no) AS hdate FROM gh_reason WHERE reason IS NULL GROUP BY doc_id, description),
holiday_days AS (SELECT DISTINCT hdate AS d FROM holiday_rows WHERE doc_id = 1)"""


def _cells_sql(views: tuple[str, ...]) -> str:
    """Dense masked timetable up to 2024-02-01 for the given views."""
    return f"""WITH {_slots_cte(views)}, {LINES_CTE}, {_HOLIDAY_PARTS}, {_HOLIDAY_DATES_CTE},
cal AS (
  SELECT CAST(g.d AS DATE) AS d, s.session
  FROM generate_series(DATE '2023-09-01', DATE '2024-02-01', INTERVAL 1 DAY) AS g(d), (VALUES ('AM'), ('PM')) AS s(session)
),
grid AS (SELECT t.*, c.d, c.session FROM totals t, cal c),
placed AS (
  SELECT g.*, s.detail AS s_detail, s.hours AS s_hours, s.students AS s_students,
    (strftime(g.d, '%a') = 'Sun' OR g.d IN (SELECT d FROM holiday_days)) AS masked
  FROM grid g LEFT JOIN slots s ON s.view = g.view AND s.entity = g.entity AND s.slot_date = g.d AND s.session = g.session
),
cells AS (
  SELECT view, entity, d AS date, strftime(d, '%d-%b-%Y') AS date_label, session,
    CAST(date_diff('day', DATE '2023-09-01', d) // 7 + 1 AS INTEGER) AS week, strftime(d, '%a') AS day,
    CASE WHEN masked THEN 'PH' ELSE s_detail END AS detail,
    CASE WHEN masked THEN NULL ELSE s_hours END AS hours,
    CASE WHEN masked THEN NULL ELSE s_students END AS students,
    CASE WHEN masked THEN 'public_holiday' WHEN s_detail IS NOT NULL THEN 'booking' ELSE 'empty' END AS status,
    total_hours, total_students
  FROM placed
)"""


_ALL_VIEWS = ("Gp", "Module", "Staff", "Venue")

STAFF_TIMETABLE_SQL = _cells_sql(("Staff",)) + "\nSELECT * FROM cells"
VENUE_TIMETABLE_SQL = _cells_sql(("Venue",)) + "\nSELECT * FROM cells"
ALL_TIMETABLES_SQL = _cells_sql(_ALL_VIEWS) + "\nSELECT * FROM cells"

STATUS_SUMMARY_SQL = _cells_sql(_ALL_VIEWS) + """
SELECT view, entity, status, count(*) AS cells FROM cells GROUP BY ALL"""

WEEKLY_ENTITY_HOURS_SQL = _cells_sql(_ALL_VIEWS) + """
SELECT view, entity, week, count(*) AS sessions, CAST(sum(hours) AS DECIMAL(12,2)) AS hours
FROM cells WHERE status = 'booking' GROUP BY ALL"""

ENTITY_UTILISATION_SQL = _cells_sql(_ALL_VIEWS) + """
SELECT view, entity, count(*) FILTER (WHERE status <> 'public_holiday') AS working,
  count(*) FILTER (WHERE status = 'booking') AS booked,
  CASE WHEN count(*) FILTER (WHERE status <> 'public_holiday') > 0
    THEN CAST(count(*) FILTER (WHERE status = 'booking') AS DOUBLE) / count(*) FILTER (WHERE status <> 'public_holiday') END AS utilisation
FROM cells GROUP BY view, entity"""

FREE_SLOTS_SQL = _cells_sql(_ALL_VIEWS) + """
SELECT view, entity, date, session, date_label, week, day FROM cells WHERE status = 'empty'"""

VENUE_WEEKLY_HEAD_COUNTS_SQL = _cells_sql(("Venue",)) + """
SELECT entity, week, count(*) AS sessions, CAST(coalesce(sum(students), 0) AS BIGINT) AS students,
  max(students) AS peak
FROM cells WHERE status = 'booking' GROUP BY entity, week"""

BUSIEST_SESSIONS_SQL = _cells_sql(_ALL_VIEWS) + """,
booked AS (SELECT view, date, session, count(*) AS booked FROM cells WHERE status = 'booking' GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY view ORDER BY booked DESC, date, session) AS rank FROM booked)
SELECT view, CAST(rank AS INTEGER) AS rank, date, session, booked FROM top WHERE rank <= 20"""

HIDDEN_BOOKINGS_SQL = f"""WITH {SLOTS_CTE}, {LINES_CTE}, {_HOLIDAY_PARTS}, {_HOLIDAY_DATES_CTE}
SELECT view, entity, slot_date AS date, session, detail, hours,
  CASE WHEN strftime(slot_date, '%a') = 'Sun' THEN 'weekend' ELSE 'holiday' END AS reason
FROM slots
WHERE slot_date BETWEEN DATE '2023-09-01' AND DATE '2024-02-01'
  AND (strftime(slot_date, '%a') = 'Sun' OR slot_date IN (SELECT d FROM holiday_days))"""

DISTINCT_HOLIDAY_DATES_SQL = f"""WITH {LINES_CTE}, {_HOLIDAY_PARTS}, {_HOLIDAY_DATES_CTE},
d AS (SELECT DISTINCT doc_id, hdate AS date FROM holiday_rows)
SELECT doc_id, date, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY date) AS INTEGER) AS position FROM d"""


_ABBREVIATIONS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

_SUSPENSIONS_CTE = f"""
sus AS (
  SELECT doc_id, line_no, year, replace(split_part(line, '(', 1), ' - ', '-') AS head FROM lines
  WHERE NOT contains(line, 'General holiday') AND contains(line, 'classes') AND contains(line, ':') AND year IS NOT NULL
),
sus_words AS (
  SELECT *, {_strip("split_part(head, ':', 2)")} AS name, string_split(replace(head, ':', ''), ' ') AS words
  FROM sus WHERE contains(head, ':')
),
sus_parts AS (
  SELECT *, words[1] AS day_part, list_position({_ABBREVIATIONS}, lower(substr(words[2], 1, 3))) AS month_no,
    regexp_full_match(words[1], '[0-9]+-[0-9]+') AS ranged
  FROM sus_words WHERE length(words[2]) >= 3
),
sus_bounds AS (
  SELECT *,
    CASE WHEN regexp_full_match(day_part, '[0-9]+') THEN TRY_CAST(day_part AS INTEGER)
         WHEN ranged THEN TRY_CAST(split_part(day_part, '-', 1) AS INTEGER) END AS d1,
    CASE WHEN regexp_full_match(day_part, '[0-9]+') THEN TRY_CAST(day_part AS INTEGER)
         WHEN ranged THEN TRY_CAST(split_part(day_part, '-', 2) AS INTEGER) END AS d2
  FROM sus_parts WHERE month_no > 0
),
sus_days AS (
  SELECT *, unnest(generate_series(d1, least(d2, 31))) AS day FROM sus_bounds WHERE d1 <= d2 AND d1 <= 31
),
suspensions AS (
  SELECT doc_id, line_no,
    CASE WHEN ranged THEN name || CAST(day - d1 + 1 AS VARCHAR) ELSE name END AS description,
    CAST(make_date(year, month_no, 1) + to_days(day - 1) AS DATE) AS sdate
  FROM sus_days
  WHERE day >= 1 AND month(make_date(year, month_no, 1) + to_days(day - 1)) = month_no
)"""

CLASS_SUSPENSIONS_SQL = f"""WITH {LINES_CTE}, {_SUSPENSIONS_CTE}
SELECT doc_id, line_no, description, sdate AS date FROM suspensions"""

HOLIDAY_CALENDAR_WITH_SUSPENSIONS_SQL = f"""WITH {LINES_CTE}, {_HOLIDAY_PARTS}, {_SUSPENSIONS_CTE},
entries AS (
  SELECT doc_id, line_no, description, hdate AS d FROM gh_reason WHERE reason IS NULL
  UNION ALL
  SELECT doc_id, line_no, description, sdate FROM suspensions
)
SELECT doc_id, description, arg_max(d, line_no) AS date FROM entries GROUP BY doc_id, description"""

HOLIDAY_CALENDAR_ALL_PAGES_SQL = f"""WITH {ALL_PAGES_LINES_CTE}, {_HOLIDAY_PARTS}
SELECT doc_id, description, arg_max(hdate, line_no) AS date FROM gh_reason WHERE reason IS NULL GROUP BY doc_id, description"""

DAILY_LOAD_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT source, row_no, CAST(loaded_at AS DATE) AS day FROM bookings)
SELECT CAST(day AS TIMESTAMP) AS window_start, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
  count(DISTINCT source) AS files, count(*) AS rows
FROM k GROUP BY day"""

OVERLAPPING_BOOKINGS_SQL = f"""WITH {VALID_BOOKINGS_CTE},
e AS (
  SELECT 'Staff' AS view, "Staff" AS entity, "Date" AS d, source, row_no, "Start", "End" FROM valid WHERE "Staff" IS NOT NULL
  UNION ALL
  SELECT 'Venue', "Venue", "Date", source, row_no, "Start", "End" FROM valid WHERE "Venue" IS NOT NULL
),
p AS (
  SELECT *, max({{'end': "End", 'source': source, 'row_no': row_no}}) OVER (
    PARTITION BY view, entity, d ORDER BY "Start", "End", source, row_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM e WHERE "End" > "Start"
)
SELECT view, entity, d AS date, source, row_no, "Start", "End", prior.source AS overlaps_source,
  prior.row_no AS overlaps_row_no, CAST(least("End", prior."end") - "Start" AS INTEGER) AS overlap_minutes
FROM p WHERE "Start" < prior."end"
"""

_COMPARED = '"Date", "Start", "End", "Weekday", "Subject", "Module", "Task", "Gp", "Venue", "Staff"'

FILE_VERSION_CHANGES_SQL = f"""WITH {VALID_BOOKINGS_CTE},
named AS (
  SELECT source, regexp_extract(source, '(?s)^(.*)_v(0|[1-9][0-9]*)[.]xlsx$', 1) AS stem,
    TRY_CAST(regexp_extract(source, '(?s)^(.*)_v(0|[1-9][0-9]*)[.]xlsx$', 2) AS BIGINT) AS version
  FROM (SELECT DISTINCT source FROM bookings)
),
versions AS (
  SELECT *, lag(version) OVER w AS previous_version, lag(source) OVER w AS previous_source
  FROM named WHERE version IS NOT NULL WINDOW w AS (PARTITION BY stem ORDER BY version)
),
pairs AS (SELECT * FROM versions WHERE previous_version IS NOT NULL),
newer AS (SELECT stem, version, previous_version, {_COMPARED}, 1 AS n FROM pairs JOIN valid USING (source)),
older AS (
  SELECT stem, version, previous_version, {_COMPARED}, -1 AS n FROM pairs JOIN valid ON valid.source = pairs.previous_source
)
SELECT stem, version, previous_version, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'dropped' END AS change,
  CAST(abs(sum(n)) AS BIGINT) AS times, {_COMPARED}
FROM (SELECT * FROM newer UNION ALL SELECT * FROM older)
GROUP BY stem, version, previous_version, {_COMPARED} HAVING sum(n) <> 0"""

RESUBMITTED_FILES_SQL = f"""WITH {VALID_BOOKINGS_CTE},
held AS MATERIALIZED (SELECT DISTINCT source, CAST(to_json([{', '.join(f"CAST({c.strip()} AS VARCHAR)" for c in _COMPARED.split(','))}]) AS VARCHAR) AS booking FROM valid),
sizes AS (SELECT source, count(*) AS n FROM held GROUP BY source),
pairs AS (
  SELECT a.source, b.source AS other_source, count(*) AS shared
  FROM held a JOIN held b ON a.booking = b.booking AND a.source < b.source GROUP BY a.source, b.source
)
SELECT b.source, other_source, s.n AS bookings, o.n AS other_bookings, shared
FROM pairs b JOIN sizes s ON s.source = b.source JOIN sizes o ON o.source = other_source
WHERE 2 * shared >= least(s.n, o.n)"""

TIMETABLE_HISTORY_SQL = f"""WITH {VALID_BOOKINGS_CTE},
entries AS (
  SELECT view, entity, "Date" AS date, {_SESSION} AS session, source, row_no, loaded_at
  FROM (SELECT 'Staff' AS view, "Staff" AS entity, * FROM valid UNION ALL SELECT 'Venue', "Venue", * FROM valid)
  WHERE entity IS NOT NULL
),
moments AS (SELECT DISTINCT view, entity, date, session, loaded_at AS moment FROM entries),
held AS (
  SELECT view, entity, date, session, moment, source, row_no
  FROM moments JOIN entries USING (view, entity, date, session) WHERE loaded_at <= moment
  QUALIFY row_number() OVER (PARTITION BY view, entity, date, session, moment ORDER BY source DESC, row_no DESC) = 1
),
starts AS (
  SELECT * FROM held
  QUALIFY (source, row_no) IS DISTINCT FROM lag((source, row_no)) OVER (PARTITION BY view, entity, date, session ORDER BY moment)
)
SELECT view, entity, date, session, moment AS valid_from,
  lead(moment) OVER (PARTITION BY view, entity, date, session ORDER BY moment) AS valid_to, source, row_no
FROM starts"""

APPROX_TOP_VENUES_SQL = f"""WITH {VALID_BOOKINGS_CTE},
c AS (SELECT "Venue" AS venue, count(*) AS n FROM valid WHERE "Venue" IS NOT NULL GROUP BY 1)
SELECT venue, CAST(n AS DOUBLE) AS estimate FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)"""

HOLDER_AT_START_SQL = f"""WITH {VALID_BOOKINGS_CTE},
entries AS (
  SELECT view, entity, "Date" AS date, {_SESSION} AS session, source, row_no,
    loaded_at <= "Date" + CASE WHEN "Start" < 720 THEN INTERVAL 0 HOUR ELSE INTERVAL 12 HOUR END AS known
  FROM (SELECT 'Staff' AS view, "Staff" AS entity, * FROM valid UNION ALL SELECT 'Venue', "Venue", * FROM valid)
  WHERE entity IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY view, entity, date, session ORDER BY source DESC, row_no DESC) AS now_rank,
    row_number() OVER (PARTITION BY view, entity, date, session, known ORDER BY source DESC, row_no DESC) AS known_rank
  FROM entries
)
SELECT n.view, n.entity, n.date, n.session, t.source, t.row_no, n.source AS now_source, n.row_no AS now_row_no
FROM ranked n LEFT JOIN ranked t
  ON t.view = n.view AND t.entity = n.entity AND t.date = n.date AND t.session = n.session AND t.known AND t.known_rank = 1
WHERE n.now_rank = 1"""

UNRESOLVED_CONFLICT_REMINDERS_SQL = f"""WITH {VALID_BOOKINGS_CTE},
files AS (
  SELECT DISTINCT source, loaded_at, nullif(regexp_extract(source, '(?s)^(.*)_v(0|[1-9][0-9]*)\\.xlsx$', 1), '') AS stem,
    TRY_CAST(regexp_extract(source, '(?s)^(.*)_v(0|[1-9][0-9]*)\\.xlsx$', 2) AS BIGINT) AS version
  FROM bookings
),
entries AS (
  SELECT view, entity, "Date" AS date, {_SESSION} AS session, source, loaded_at, "Date" - INTERVAL 7 DAY AS deadline
  FROM (SELECT 'Staff' AS view, "Staff" AS entity, * FROM valid UNION ALL SELECT 'Venue', "Venue", * FROM valid WHERE "Venue" <> 'ONLINE')
  WHERE entity IS NOT NULL
)
SELECT view, entity, date, session, count(*) AS bookings
FROM entries e JOIN files f ON f.source = e.source
WHERE e.loaded_at <= deadline AND NOT EXISTS (
  SELECT 1 FROM files g WHERE g.stem = f.stem AND g.version > f.version AND g.loaded_at <= e.deadline
)
GROUP BY view, entity, date, session HAVING count(*) > 1"""

PEAK_ROOMS_IN_USE_SQL = f"""WITH {VALID_BOOKINGS_CTE},
used AS (
  SELECT DISTINCT "Date" AS date, "Venue" AS venue, unnest(range("Start", "End")) AS minute
  FROM valid WHERE "Venue" <> 'ONLINE' AND "End" > "Start"
),
counted AS (SELECT date, minute, count(*) AS rooms FROM used GROUP BY date, minute),
peaks AS (SELECT date, max(rooms) AS peak FROM counted GROUP BY date)
SELECT date, peak, CAST(min(minute) AS INTEGER) AS peak_from, CAST(count(*) AS INTEGER) AS peak_minutes
FROM counted JOIN peaks USING (date) WHERE rooms = peak GROUP BY date, peak"""

COMMON_FREE_SESSIONS_SQL = f"""WITH {VALID_BOOKINGS_CTE}, {LINES_CTE}, {_HOLIDAY_PARTS}, {_HOLIDAY_DATES_CTE},
working AS (
  SELECT CAST(d AS DATE) AS date, session
  FROM (SELECT unnest(generate_series(DATE '2023-09-01', DATE '2024-02-01', INTERVAL 1 DAY)) AS d), (VALUES ('AM'), ('PM')) s(session)
  WHERE dayofweek(d) <> 0 AND CAST(d AS DATE) NOT IN (SELECT d FROM holiday_days WHERE d IS NOT NULL)
),
members AS (SELECT DISTINCT "Module" AS module, "Staff" AS staff FROM valid WHERE "Module" IS NOT NULL AND "Staff" IS NOT NULL),
busy AS (SELECT DISTINCT "Staff" AS staff, "Date" AS date, {_SESSION} AS session FROM valid)
SELECT module, date, session, count(*) AS team, count(*) FILTER (b.staff IS NULL) AS free, count(b.staff) = 0 AS all_free
FROM members CROSS JOIN working LEFT JOIN busy b USING (staff, date, session)
GROUP BY module, date, session"""

BOOKING_SERIES_SQL = f"""WITH {VALID_BOOKINGS_CTE}, {LINES_CTE}, {_HOLIDAY_PARTS}, {_HOLIDAY_DATES_CTE},
held AS (
  SELECT DISTINCT "Module" AS module, "Task" AS task, "Gp" AS gp, strftime("Date", '%a') AS day, "Start" AS start, "Date" AS date
  FROM valid WHERE "Module" IS NOT NULL AND "Date" BETWEEN DATE '2023-09-01' AND DATE '2024-11-30'
),
classes AS (
  SELECT module, task, gp, day, start, min(date) AS first_date, max(date) AS last_date, list(date) AS dates
  FROM held GROUP BY ALL HAVING count(*) > 1
),
weeks AS (SELECT *, CAST(unnest(generate_series(first_date, last_date, INTERVAL 7 DAY)) AS DATE) AS week FROM classes)
SELECT module, task, gp, day, start, first_date, last_date, len(dates) AS held,
  coalesce(list(week ORDER BY week) FILTER (NOT list_contains(dates, week) AND week IN (SELECT d FROM holiday_days)), []) AS holiday_dates,
  coalesce(list(week ORDER BY week) FILTER (NOT list_contains(dates, week) AND week NOT IN (SELECT d FROM holiday_days)), []) AS missed_dates
FROM weeks GROUP BY ALL"""


def _column_rules_sql(columns: tuple[str, ...], percent: int) -> str:
    """Every choice of one or two deciding columns and a decided one, counted by itself."""
    parts = []
    for deciding in [*itertools.combinations(columns, 1), *itertools.combinations(columns, 2)]:
        given = ", ".join(f'"{c}"' for c in deciding)
        for decided in columns:
            if decided in deciding:
                continue
            filled = " AND ".join(f'"{c}" IS NOT NULL' for c in (*deciding, decided))
            parts.append(f"""SELECT '{",".join(deciding)}' AS deciding, '{decided}' AS decided, sum(n) AS bookings, sum(most) AS kept
  FROM (SELECT sum(n) AS n, max(n) AS most FROM (SELECT {given}, count(*) AS n FROM valid WHERE {filled} GROUP BY {given}, "{decided}")
    GROUP BY {given} HAVING sum(n) > 1)""")
    union = "\n  UNION ALL ".join(parts)
    return f"""WITH {VALID_BOOKINGS_CTE.replace("valid AS (", "valid AS MATERIALIZED (")},
candidates AS ({union}),
rules AS (SELECT * FROM candidates WHERE 100 * kept >= {percent} * bookings)
SELECT deciding, decided, CAST(bookings AS BIGINT) AS bookings, CAST(kept AS BIGINT) AS kept FROM rules r
WHERE NOT EXISTS (
  SELECT 1 FROM rules s WHERE s.decided = r.decided AND s.deciding <> r.deciding AND list_contains(string_split(r.deciding, ','), s.deciding)
)"""


COLUMN_RULES_SQL = _column_rules_sql(("Date", "Start", "End", "Weekday", "Subject", "Module", "Task", "Gp", "Venue", "Staff"), 95)

EQUIVALENT_SQL: dict[str, str] = {
    "drop_footer": DROP_FOOTER_SQL,
    "distinct_booking_rows": DISTINCT_BOOKING_ROWS_SQL,
    "load_bookings": LOAD_BOOKINGS_SQL,
    "audit_booking_headers": AUDIT_BOOKING_HEADERS_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "booking_slots": BOOKING_SLOTS_SQL,
    "booking_measures": BOOKING_MEASURES_SQL,
    "entity_totals": ENTITY_TOTALS_SQL,
    "total_labels": TOTAL_LABELS_SQL,
    "slot_conflicts": SLOT_CONFLICTS_SQL,
    "staff_venue_pairs": STAFF_VENUE_PAIRS_SQL,
    "invalid_durations": INVALID_DURATIONS_SQL,
    "bad_head_counts": BAD_HEAD_COUNTS_SQL,
    "weekday_mismatches": WEEKDAY_MISMATCHES_SQL,
    "late_loaded_bookings": LATE_LOADED_BOOKINGS_SQL,
    "entity_first_last_dates": ENTITY_FIRST_LAST_DATES_SQL,
    "monthly_entity_hours": MONTHLY_ENTITY_HOURS_SQL,
    "top_entities_by_hours": TOP_ENTITIES_BY_HOURS_SQL,
    "slot_keys": SLOT_KEYS_SQL,
    "slot_positions": SLOT_POSITIONS_SQL,
    "slots_outside_calendar": SLOTS_OUTSIDE_CALENDAR_SQL,
    "distinct_entities": DISTINCT_ENTITIES_SQL,
    "entity_order": ENTITY_ORDER_SQL,
    "entity_name_variants": ENTITY_NAME_VARIANTS_SQL,
    "document_lines": DOCUMENT_LINES_SQL,
    "selected_pages_text": SELECTED_PAGES_TEXT_SQL,
    "document_years": DOCUMENT_YEARS_SQL,
    "holiday_calendar": HOLIDAY_CALENDAR_SQL,
    "unparsed_holiday_lines": UNPARSED_HOLIDAY_LINES_SQL,
    "general_holiday_days": GENERAL_HOLIDAY_DAYS_SQL,
    "staff_timetable": STAFF_TIMETABLE_SQL,
    "venue_timetable": VENUE_TIMETABLE_SQL,
    "all_timetables": ALL_TIMETABLES_SQL,
    "build_timetables": ALL_TIMETABLES_SQL,
    "write_timetable_views": ALL_TIMETABLES_SQL,
    "status_summary": STATUS_SUMMARY_SQL,
    "weekly_entity_hours": WEEKLY_ENTITY_HOURS_SQL,
    "entity_utilisation": ENTITY_UTILISATION_SQL,
    "free_slots": FREE_SLOTS_SQL,
    "venue_weekly_head_counts": VENUE_WEEKLY_HEAD_COUNTS_SQL,
    "busiest_sessions": BUSIEST_SESSIONS_SQL,
    "hidden_bookings": HIDDEN_BOOKINGS_SQL,
    "distinct_holiday_dates": DISTINCT_HOLIDAY_DATES_SQL,
    "class_suspensions": CLASS_SUSPENSIONS_SQL,
    "holiday_calendar_with_suspensions": HOLIDAY_CALENDAR_WITH_SUSPENSIONS_SQL,
    "holiday_calendar_all_pages": HOLIDAY_CALENDAR_ALL_PAGES_SQL,
    "overlapping_bookings": OVERLAPPING_BOOKINGS_SQL,
    "approx_top_venues": APPROX_TOP_VENUES_SQL,
    "file_version_changes": FILE_VERSION_CHANGES_SQL,
    "timetable_history": TIMETABLE_HISTORY_SQL,
    "holder_at_start": HOLDER_AT_START_SQL,
    "resubmitted_files": RESUBMITTED_FILES_SQL,
    "peak_rooms_in_use": PEAK_ROOMS_IN_USE_SQL,
    "common_free_sessions": COMMON_FREE_SESSIONS_SQL,
    "booking_series": BOOKING_SERIES_SQL,
    "column_rules": COLUMN_RULES_SQL,
}
