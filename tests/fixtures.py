"""Small hand-built calendars with the awkward rows cleaning must handle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from calendarium.schemas import RAW_SCHEMA

# (date, type, locale, locale_name, description, transferred); None is a stored null.
EDGE_ROWS = [
    ("2020-01-01", "holiday", "NATIONAL", "Freedonia", "new year", "False"),
    ("2020-01-01", "Event", "Local", "Freedonia", "new year", "True"),
    ("2020-01-01", "Holiday", "National", "Freedonia", "NEW YEAR", "0"),
    (None, "Holiday", "Local", "Alba", "no date", "False"),
    ("2020-02-29", None, "Local", "Alba", "leap day", "False"),
    ("2020-02-29", "Holiday", "Local", "Alba", "leap day", "1"),
    ("2020-03-01", "Holiday", "Local", "NA", "null token", "False"),
    ("2020-03-02", "Event", "Local", "Alba", None, None),
    ("2020-03-02", "Event", "Local", "Alba", "Unknown", "True"),
    ("2021-02-29", "Event", "Local", "Alba", "no such day", "False"),
    ("2020-04-05 10:00:00", "Event", "Local", "Alba", "has a time", "False"),
    ("2020-4-5", " work day ", "Regional", "isla de los pinos", "cup: north-south, o'neil's 1st", "yes"),
    ("2020-12-25", "Holiday", "National", "Freedonia", "  ", "TRUE"),
    ("2020-12-26", "Holiday", None, "Freedonia", "no locale", "False"),
]

EDGE_CLEANED = [
    (dt.date(2020, 1, 1), "Holiday", "National", "Freedonia", "New Year", False, 2020, 1, "January", "Wednesday"),
    (dt.date(2020, 1, 1), "Holiday", "National", "Freedonia", "New Year", False, 2020, 1, "January", "Wednesday"),
    (dt.date(2020, 2, 29), "Holiday", "Local", "Alba", "Leap Day", True, 2020, 2, "February", "Saturday"),
    (dt.date(2020, 3, 2), "Event", "Local", "Alba", "Unknown", False, 2020, 3, "March", "Monday"),
    (
        dt.date(2020, 4, 5),
        "Work Day",
        "Regional",
        "Isla De Los Pinos",
        "Cup: North-South, O'Neil'S 1St",
        False,
        2020,
        4,
        "April",
        "Sunday",
    ),
    (dt.date(2020, 12, 25), "Holiday", "National", "Freedonia", "", True, 2020, 12, "December", "Friday"),
]

EDGE_SUMMARY = [
    (2020, 1, "January", "Holiday", "National", 2),
    (2020, 2, "February", "Holiday", "Local", 1),
    (2020, 3, "March", "Event", "Local", 1),
    (2020, 4, "April", "Work Day", "Regional", 1),
    (2020, 12, "December", "Holiday", "National", 1),
]

LANDED = dt.datetime(2020, 6, 1, 12, 0, 0)


def raw_frame(spark: SparkSession, rows=EDGE_ROWS, load_id: int = 1, landed_at=LANDED, first_id: int = 1) -> DataFrame:
    """Raw landed lines, one load, in the given order."""
    data = [
        (first_id + i, load_id, i + 1, landed_at, *values) for i, values in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)
