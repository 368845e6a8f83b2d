"""DuckDB statements that state what each calendar query returns.

They run over the same Parquet tables, registered as views under their
table names, and serve as an independent statement of the cleaning rules
for tests: null tokens, required columns, defaults, keep-first in reading
order, strict dates, boolean text, stripping and Python-style title case.
The title case here splits text into runs of letters with case (Lu, Ll,
Lt) and of other characters, which agrees with Python for the letters the
calendar uses.
"""

from __future__ import annotations

from calendarium.functions.nulls import NULL_TOKENS
from calendarium.functions.text import WHITESPACE

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"
_RUNS = rf"{_CASED}+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+"


def _token(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _std(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all(trim({c}, {_WS}), '{_RUNS}'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^{_CASED}') THEN "
        f"(CASE WHEN left(r, 1) = 'ß' THEN 'Ss' ELSE upper(left(r, 1)) END) || lower(substr(r, 2)) "
        f"ELSE r END), '')"
    )


def _parse(c: str) -> str:
    y = f"TRY_CAST(split_part({c}, '-', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({c}, '-', 2) AS INTEGER)"
    d = f"TRY_CAST(split_part({c}, '-', 3) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {y} > 0 "
        f"AND {m} BETWEEN 1 AND 12 THEN "
        f"(CASE WHEN {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END) END"
    )


def _bool(c: str) -> str:
    return f"coalesce(lower({c}) IN ('true', '1'), false)"


_VALUES = ("date", "type", "locale", "locale_name", "description", "transferred")
_TEXT = ("type", "locale", "locale_name", "description")

# Shared steps: null tokens, missing flag, defaults, keep-first ranking.
_STEPS = f"""
tokens AS (
  SELECT line_id, load_id, line_no, landed_at,
         {", ".join(f"{_token(c)} AS {c}" for c in _VALUES)}
  FROM holiday_events
),
tagged AS (
  SELECT line_id, load_id, line_no, landed_at, date, type, locale, locale_name,
         coalesce(description, 'Unknown') AS description,
         coalesce(transferred, 'False') AS transferred,
         (date IS NULL OR type IS NULL OR locale IS NULL OR locale_name IS NULL) AS missing
  FROM tokens
),
present AS (SELECT * EXCLUDE (missing) FROM tagged WHERE NOT missing),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY date, description, locale_name
                            ORDER BY landed_at, load_id, line_no, line_id) AS rn,
         first_value(line_id) OVER (PARTITION BY date, description, locale_name
                            ORDER BY landed_at, load_id, line_no, line_id) AS kept_line_id
  FROM present
),
firsts AS (SELECT * EXCLUDE (rn, kept_line_id), {_parse("date")} AS d FROM ranked WHERE rn = 1),
cleaned AS (
  SELECT d AS date, {_std("type")} AS type, {_std("locale")} AS locale,
         {_std("locale_name")} AS locale_name, {_std("description")} AS description,
         {_bool("transferred")} AS transferred,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name, dayname(d) AS day_of_week
  FROM firsts WHERE d IS NOT NULL
),
summary AS (
  SELECT year, month, month_name, type, locale, COUNT(*) AS holiday_count
  FROM cleaned GROUP BY year, month, month_name, type, locale
)
"""


def _with(body: str) -> str:
    return f"WITH {_STEPS.strip()}{'' if body.strip().startswith(',') else chr(10)}{body.strip()}\n"


_LINE = "line_id, " + ", ".join(_VALUES)

CLEANED_CALENDAR_SQL = _with("SELECT * FROM cleaned")
MONTHLY_SUMMARY_SQL = _with("SELECT * FROM summary")
SORTED_SUMMARY_SQL = _with("SELECT * FROM summary ORDER BY year, month, type, locale")
ROWS_PER_TYPE_SQL = _with("SELECT type, COUNT(*) AS total FROM cleaned GROUP BY type ORDER BY total DESC, type")
ROWS_PER_LOCALE_SQL = _with(
    "SELECT locale, COUNT(*) AS total FROM cleaned GROUP BY locale ORDER BY total DESC, locale"
)
ROWS_PER_YEAR_SQL = _with("SELECT year, COUNT(*) AS total FROM cleaned GROUP BY year ORDER BY year")
TOP_FIVE_MONTHS_SQL = _with(
    "SELECT month_name, COUNT(*) AS total FROM cleaned GROUP BY month_name ORDER BY total DESC, month_name LIMIT 5"
)
FOUR_REPORTS_SQL = _with("""
SELECT report, key, total FROM (
  SELECT 'by_type' AS report, type AS key, COUNT(*) AS total FROM cleaned GROUP BY type
  UNION ALL SELECT 'by_locale', locale, COUNT(*) FROM cleaned GROUP BY locale
  UNION ALL SELECT 'by_year', CAST(year AS VARCHAR), COUNT(*) FROM cleaned GROUP BY year
  UNION ALL SELECT * FROM (
    SELECT 'top_months', month_name, COUNT(*) AS total FROM cleaned GROUP BY month_name
    ORDER BY total DESC, month_name LIMIT 5)
)
""")
CLEANING_AUDIT_SQL = _with("""
SELECT (SELECT COUNT(*) FROM tagged) AS rows_read,
       (SELECT COUNT(*) FROM tagged WHERE missing) AS dropped_missing,
       (SELECT COUNT(*) FROM ranked WHERE rn > 1) AS dropped_duplicate,
       (SELECT COUNT(*) FROM firsts WHERE d IS NULL) AS dropped_corrupt_date,
       (SELECT COUNT(*) FROM cleaned) AS rows_kept
""")
_PER_LOAD = """
SELECT t.load_id, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE t.missing) AS dropped_missing,
       COUNT(*) FILTER (WHERE r.rn > 1) AS dropped_duplicate,
       COUNT(*) FILTER (WHERE r.rn = 1 AND f.d IS NULL) AS dropped_corrupt_date,
       COUNT(*) FILTER (WHERE r.rn = 1 AND f.d IS NOT NULL) AS rows_kept
FROM tagged t LEFT JOIN ranked r USING (line_id) LEFT JOIN firsts f USING (line_id)
GROUP BY t.load_id
"""
AUDIT_PER_LOAD_SQL = _with(_PER_LOAD)
AUDIT_PER_SENDER_SQL = _with(f"""
SELECT lower(trim(l.sender, {_WS})) AS sender, COUNT(*) AS loads,
       CAST(SUM(a.rows_read) AS BIGINT) AS rows_read,
       CAST(SUM(a.dropped_missing) AS BIGINT) AS dropped_missing,
       CAST(SUM(a.dropped_duplicate) AS BIGINT) AS dropped_duplicate,
       CAST(SUM(a.dropped_corrupt_date) AS BIGINT) AS dropped_corrupt_date,
       CAST(SUM(a.rows_kept) AS BIGINT) AS rows_kept
FROM ({_PER_LOAD}) a LEFT JOIN holiday_loads l USING (load_id)
GROUP BY 1
""")
REJECTED_LINES_SQL = _with(f"""
SELECT e.line_id, q.reason, q.kept_line_id, {", ".join(f"e.{c}" for c in _VALUES)}
FROM (
  SELECT line_id, 'missing' AS reason, CAST(NULL AS BIGINT) AS kept_line_id FROM tagged WHERE missing
  UNION ALL SELECT line_id, 'duplicate', kept_line_id FROM ranked WHERE rn > 1
  UNION ALL SELECT line_id, 'corrupt_date', CAST(NULL AS BIGINT) FROM firsts WHERE d IS NULL
) q JOIN holiday_events e USING (line_id)
""")
REPEATED_KEYS_SQL = _with("""
SELECT date, description, locale_name, COUNT(*) AS rows, min(kept_line_id) AS kept_line_id
FROM ranked GROUP BY date, description, locale_name HAVING COUNT(*) > 1
""")
NULL_TOKENS_SQL = _with(f"SELECT {_LINE} FROM tokens")
PRESENT_LINES_SQL = _with(
    f"SELECT line_id, date, type, locale, locale_name, "
    f"(SELECT description FROM tokens x WHERE x.line_id = p.line_id) AS description, "
    f"(SELECT transferred FROM tokens x WHERE x.line_id = p.line_id) AS transferred FROM present p"
)
FILLED_LINES_SQL = _with(f"SELECT {_LINE} FROM present")
FIRST_COPIES_SQL = _with(f"SELECT {_LINE} FROM ranked WHERE rn = 1")
VALID_FIRST_COPIES_SQL = _with(f"SELECT {_LINE} FROM firsts WHERE d IS NOT NULL")
PARSED_DATES_SQL = f"SELECT line_id, date AS date_text, {_parse('date')} AS parsed FROM holiday_events"
_VALID = f"SELECT line_id, {_parse('date')} AS d FROM holiday_events"
YEAR_MONTH_SQL = (
    f"SELECT line_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month "
    f"FROM ({_VALID}) WHERE d IS NOT NULL"
)
MONTH_DAY_NAMES_SQL = (
    f"SELECT line_id, monthname(d) AS month_name, dayname(d) AS day_of_week FROM ({_VALID}) WHERE d IS NOT NULL"
)
ISO_DATES_SQL = (
    "SELECT line_id, lpad(CAST(year(d) AS VARCHAR), 4, '0') || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0') "
    f"|| '-' || lpad(CAST(day(d) AS VARCHAR), 2, '0') AS iso FROM ({_VALID}) WHERE d IS NOT NULL"
)
TRANSFERRED_FLAGS_SQL = f"SELECT line_id, {_bool('transferred')} AS transferred FROM holiday_events"
STANDARD_TEXT_SQL = _with(
    "SELECT line_id, " + ", ".join(f"{_std(c)} AS {c}" for c in _TEXT) + " FROM tokens"
)
MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"COUNT(*) FILTER (WHERE {c} IN ({_TOKENS})) AS tokens, "
    f"COUNT(*) FILTER (WHERE {c} NOT IN ({_TOKENS}) AND length({c}) > 0 AND length(trim({c}, {_WS})) = 0) AS blank "
    f"FROM holiday_events"
    for c in _VALUES
)
TEXT_VALUES_SQL = _with(
    "SELECT \"column\", raw_value, "
    + _std("raw_value")
    + " AS clean_value, COUNT(*) AS rows FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS raw_value FROM tokens" for c in _TEXT)
    + ") WHERE raw_value IS NOT NULL GROUP BY \"column\", raw_value"
)
LOAD_LINE_COUNTS_SQL = """
SELECT l.load_id, l.src_file, l.status, l.declared_rows, coalesce(c.n, 0) AS landed_rows,
       coalesce(l.declared_rows = coalesce(c.n, 0), false) AS matches
FROM holiday_loads l LEFT JOIN (SELECT load_id, COUNT(*) AS n FROM holiday_events GROUP BY load_id) c USING (load_id)
"""
LATEST_LOAD_LINES_SQL = """
SELECT line_id, load_id, line_no, date, type, locale, locale_name, description, transferred
FROM holiday_events
WHERE load_id IN (
  SELECT load_id FROM (
    SELECT load_id, row_number() OVER (PARTITION BY src_file ORDER BY landed_at DESC, load_id DESC) AS rn
    FROM holiday_loads) WHERE rn = 1)
"""
PLACE_CHECK_SQL = _with(f"""
SELECT c.locale_name, c.locale, c.rows,
       CASE WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.name = c.locale_name) THEN 'unknown_place'
            WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.name = c.locale_name AND k.loc = c.locale)
            THEN 'locale_mismatch' ELSE 'ok' END AS status
FROM (SELECT locale_name, locale, COUNT(*) AS rows FROM cleaned GROUP BY locale_name, locale) c,
     LATERAL (SELECT 1) AS one(x)
""").replace(
    "\nSELECT c.locale_name",
    f",\nknown AS (SELECT {_std('place_name')} AS name, {_std('locale')} AS loc FROM place_names)\nSELECT c.locale_name",
    1,
)
REOPENED_MONTHS_SQL = _with("""
SELECT l.load_id, l.landed_at,
       CAST(coalesce(SUM(m.rows), 0) AS BIGINT) AS rows_kept,
       COUNT(m.month) AS months,
       COUNT(m.month) FILTER (WHERE m.rk > 1) AS months_reopened,
       CAST(coalesce(SUM(m.rows) FILTER (WHERE m.rk > 1), 0) AS BIGINT) AS rows_reopened
FROM (SELECT load_id, min(landed_at) AS landed_at FROM holiday_events GROUP BY load_id) l
LEFT JOIN (
  SELECT load_id, year, month, rows,
         row_number() OVER (PARTITION BY year, month ORDER BY landed_at, load_id) AS rk
  FROM (SELECT load_id, landed_at, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
               COUNT(*) AS rows
        FROM firsts WHERE d IS NOT NULL GROUP BY ALL)
) m USING (load_id)
GROUP BY l.load_id, l.landed_at
""")
SUMMARY_STATES_SQL = _with(f"""
, kept AS (SELECT CAST(landed_at AS DATE) AS day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
                monthname(d) AS month_name, {_std("type")} AS type, {_std("locale")} AS locale
         FROM firsts WHERE d IS NOT NULL)
SELECT year, month, month_name, type, locale, day AS valid_from, lead(day) OVER w AS valid_to,
       (SELECT COUNT(*) FROM kept k WHERE k.year = g.year AND k.month = g.month AND k.type = g.type
        AND k.locale = g.locale AND k.day <= g.day) AS holiday_count
FROM (SELECT DISTINCT * FROM kept) g WINDOW w AS (PARTITION BY year, month, type, locale ORDER BY day)
""")
ENTRY_VERSIONS_SQL = _with(f"""
, copies AS (
  SELECT {_parse("date")} AS date, {_std("locale_name")} AS locale_name, {_std("description")} AS description,
         {{'type': {_std("type")}, 'locale': {_std("locale")}, 'transferred': {_bool("transferred")}}} AS state,
         landed_at, row(load_id, line_no, line_id) AS place
  FROM present),
moments AS (
  SELECT date, locale_name, description, landed_at, arg_max(state, place) AS state
  FROM copies WHERE date IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT * FROM moments
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY date, locale_name, description ORDER BY landed_at))
SELECT date, locale_name, description, state.type AS type, state.locale AS locale, state.transferred AS transferred,
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY date, locale_name, description ORDER BY landed_at) AS valid_to
FROM changes
""")
MAJORITY_SQL = _with(f"""
, copies AS (
  SELECT {_parse("date")} AS date, {_std("locale_name")} AS locale_name, {_std("description")} AS description,
         {_std("type")} AS type, {_std("locale")} AS locale, {_bool("transferred")} AS transferred,
         coalesce(lower(trim(l.sender, {_WS})), 'no sender') AS sender, row(p.landed_at, load_id, line_no, line_id) AS place
  FROM present p LEFT JOIN (SELECT load_id, sender FROM holiday_loads) l USING (load_id)),
versions AS (
  SELECT date, locale_name, description, type, locale, transferred, COUNT(DISTINCT sender) AS votes, min(place) AS first
  FROM copies WHERE date IS NOT NULL GROUP BY ALL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY date, locale_name, description ORDER BY votes DESC, first) AS rk,
         COUNT(*) OVER (PARTITION BY date, locale_name, description) AS versions
  FROM versions)
SELECT date, locale_name, description, type, locale, transferred, votes, s.senders, versions
FROM ordered JOIN (SELECT date, locale_name, description, COUNT(DISTINCT sender) AS senders FROM copies GROUP BY ALL) s
  USING (date, locale_name, description)
WHERE rk = 1
""")
MOVED_DAYS_SQL = _with("""
, halves AS (
  SELECT DISTINCT CASE WHEN transferred THEN 'moved' ELSE 'observed' END AS role, locale_name, date, description
  FROM cleaned WHERE transferred OR type = 'Transfer')
SELECT role, locale_name, date, description, (
  SELECT o.date FROM halves o
  WHERE o.role <> h.role AND o.locale_name = h.locale_name AND abs(o.date - h.date) BETWEEN 1 AND 7
    AND CASE WHEN h.role = 'moved' THEN o.description = h.description OR ends_with(o.description, ' ' || h.description)
        ELSE h.description = o.description OR ends_with(h.description, ' ' || o.description) END
  ORDER BY abs(o.date - h.date), o.date DESC LIMIT 1) AS other_date
FROM halves h
""")
PLACE_MONTHS_SQL = _with(f"""
, above AS (
  SELECT place_id, place_id AS up FROM place_names
  UNION SELECT a.place_id, p.parent_id FROM above a JOIN place_names p ON p.place_id = a.up WHERE p.parent_id IS NOT NULL),
entries AS (
  SELECT DISTINCT a.place_id, c.date, c.type = 'Work Day' AS work
  FROM above a JOIN place_names p ON p.place_id = a.up JOIN cleaned c ON c.locale_name = {_std("p.place_name")}
  WHERE NOT c.transferred AND c.type IN ('Holiday', 'Additional', 'Bridge', 'Transfer', 'Work Day')),
states AS (SELECT place_id, date, bool_or(NOT work) AS off FROM entries GROUP BY ALL),
calendar AS (
  SELECT CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT year FROM cleaned))
SELECT p.place_id, p.place_name, CAST(year(c.date) AS INTEGER) AS year, CAST(month(c.date) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE s.off) AS days_off,
       COUNT(*) FILTER (WHERE NOT coalesce(s.off, false) AND (isodow(c.date) < 6 OR s.off IS NOT NULL)) AS working_days
FROM place_names p CROSS JOIN calendar c LEFT JOIN states s ON s.place_id = p.place_id AND s.date = c.date
GROUP BY ALL
""").replace("WITH", "WITH RECURSIVE", 1)
SENDER_WITHDRAWN_SQL = CLEANED_CALENDAR_SQL.replace(
    "FROM holiday_events",
    "FROM holiday_events WHERE load_id NOT IN "
    f"(SELECT load_id FROM holiday_loads WHERE lower(trim(sender, {_WS})) = 'ministry-feed')",
)
MONTHLY_RUNS_SQL = _with(f"""
, months AS (SELECT CAST(date_trunc('month', landed_at) AS DATE) AS run_month, COUNT(*) AS new_lines,
                  COUNT(DISTINCT load_id) AS new_loads FROM holiday_events GROUP BY 1),
kept AS (SELECT CAST(date_trunc('month', landed_at) AS DATE) AS landed, year(d) AS y, month(d) AS m,
                {_std("type")} AS type, {_std("locale")} AS locale FROM firsts WHERE d IS NOT NULL)
SELECT run_month, new_loads, new_lines, (SELECT COUNT(*) FROM kept WHERE landed <= run_month) AS cleaned_rows,
       (SELECT COUNT(DISTINCT (y, m, type, locale)) FROM kept WHERE landed <= run_month) AS summary_rows
FROM months
""")
ONE_YEAR_SQL = _with("SELECT * FROM cleaned WHERE year = 2016")
TABLE_COUNTS_SQL = _with("""
SELECT 'holidays_cleaned' AS table_name, (SELECT COUNT(*) FROM cleaned) AS row_count
UNION ALL SELECT 'holidays_summary', (SELECT COUNT(*) FROM summary)
""")
CSV_TEXT_SQL = _with("""
SELECT strftime(date, '%Y-%m-%d') AS date, type, locale, locale_name, description,
       CASE WHEN transferred THEN 'True' ELSE 'False' END AS transferred,
       CAST(year AS VARCHAR) AS year, CAST(month AS VARCHAR) AS month, month_name, day_of_week
FROM cleaned
""")
# A landed line: empty text is an empty field and lands as null; lines of unlisted loads have no file.
_LANDED = (
    "SELECT line_id, load_id, line_no, "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in _VALUES)
    + " FROM holiday_events WHERE load_id IN (SELECT load_id FROM holiday_loads)"
)
LANDED_LINES_SQL = _LANDED
SCANNED_LINES_SQL = (
    "SELECT line_id, load_id, line_no, "
    + ", ".join(f"{_token(c)} AS {c}" for c in _VALUES)
    + f" FROM ({_LANDED})"
)
STREAM_LANDED_SQL = "SELECT line_id, load_id, line_no, landed_at, " + ", ".join(_VALUES) + " FROM holiday_events"
PUBLISHED_COUNTS_SQL = _with(f"""
SELECT 'raw' AS zone, 'holidays_events' AS name, (SELECT COUNT(*) FROM ({_LANDED})) AS rows
UNION ALL SELECT 'processed', 'holidays_cleaned', (SELECT COUNT(*) FROM cleaned)
UNION ALL SELECT 'processed', 'holidays_summary', (SELECT COUNT(*) FROM summary)
UNION ALL SELECT 'warehouse', 'holidays_cleaned', (SELECT COUNT(*) FROM cleaned)
UNION ALL SELECT 'warehouse', 'holidays_summary', (SELECT COUNT(*) FROM summary)
""")

BY_QUERY = {
    "null_tokens": NULL_TOKENS_SQL,
    "drop_missing": PRESENT_LINES_SQL,
    "fill_defaults": FILLED_LINES_SQL,
    "dedup_keep_first": FIRST_COPIES_SQL,
    "drop_invalid_dates": VALID_FIRST_COPIES_SQL,
    "parse_date": PARSED_DATES_SQL,
    "date_parts": YEAR_MONTH_SQL,
    "date_names": MONTH_DAY_NAMES_SQL,
    "format_date": ISO_DATES_SQL,
    "coerce_boolean": TRANSFERRED_FLAGS_SQL,
    "standardise_text": STANDARD_TEXT_SQL,
    "clean_events": CLEANED_CALENDAR_SQL,
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "sort_summary": SORTED_SUMMARY_SQL,
    "count_by_type": ROWS_PER_TYPE_SQL,
    "count_by_locale": ROWS_PER_LOCALE_SQL,
    "count_by_year": ROWS_PER_YEAR_SQL,
    "top_months": TOP_FIVE_MONTHS_SQL,
    "sample_reports": FOUR_REPORTS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "cleaning_audit_by_load": AUDIT_PER_LOAD_SQL,
    "sender_audit": AUDIT_PER_SENDER_SQL,
    "backfill_by_load": REOPENED_MONTHS_SQL,
    "quarantine_rejects": REJECTED_LINES_SQL,
    "duplicate_groups": REPEATED_KEYS_SQL,
    "missing_by_column": MISSING_PROFILE_SQL,
    "load_reconciliation": LOAD_LINE_COUNTS_SQL,
    "place_conformance": PLACE_CHECK_SQL,
    "text_value_map": TEXT_VALUES_SQL,
    "land_latest_loads": LATEST_LOAD_LINES_SQL,
    "cleaned_by_year": ONE_YEAR_SQL,
    "summary_history": SUMMARY_STATES_SQL,
    "entry_history": ENTRY_VERSIONS_SQL,
    "agreed_calendar": MAJORITY_SQL,
    "moved_holidays": MOVED_DAYS_SQL,
    "working_days_by_place": PLACE_MONTHS_SQL,
}
