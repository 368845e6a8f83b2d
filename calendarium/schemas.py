"""Column names, table schemas and the calendar preset used across the package."""

from __future__ import annotations

from pyspark.sql import types as T

# The six value columns of a landed calendar line, in their usual header order.
VALUE_COLUMNS = ("date", "type", "locale", "locale_name", "description", "transferred")

# Columns that must be present for a line to be kept.
REQUIRED_COLUMNS = ("date", "type", "locale", "locale_name")

# Defaults for optional columns, as text, applied before deduplication.
DEFAULTS = {"description": "Unknown", "transferred": "False"}

# Raw text columns that identify one calendar entry.
DEDUP_KEY = ("date", "description", "locale_name")

# Reading order of landed lines: when the load landed, the load, the line in its file.
READING_ORDER = ("landed_at", "load_id", "line_no")

# Text columns that are stripped and title-cased.
TEXT_COLUMNS = ("type", "locale", "locale_name", "description")

# Grouping columns of the monthly summary.
SUMMARY_KEYS = ("year", "month", "month_name", "type", "locale")

CLEANED_TABLE = "holidays_cleaned"
SUMMARY_TABLE = "holidays_summary"

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("locale_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("transferred", T.BooleanType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("holiday_count", T.LongType()),
    ]
)

CLEANED_COLUMNS = tuple(f.name for f in CLEANED_SCHEMA.fields)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)

# Landed raw rows: identity, reading order and the six value columns as text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in VALUE_COLUMNS]
)
