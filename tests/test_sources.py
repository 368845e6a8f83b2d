import datetime as dt
import os

import pytest

from calendarium.operators import cleaning, reports
from tests.fixtures import raw_frame


def write_file(root, load_id, text, name="part-0.csv"):
    folder = os.path.join(root, f"load_id={load_id}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def sender_files(root):
    # Made-up sender files: column orders differ, one adds notes, values keep outer spaces.
    write_file(
        root,
        1,
        "line_id,date,type,locale,locale_name,description,transferred\n"
        '10,2020-01-01,holiday, National ,Alba,"cup: north-south, o\'neil\'s",True\n'
        '11,2020-01-02,Event,Local,Alba,"say ""hi""",\n'
        "12,,Event,Local,Alba,NA,0\n",
    )
    write_file(
        root,
        2,
        "line_id,type,date,locale,locale_name,description,transferred,notes\n"
        "20,Bridge,2020-03-04,Regional,Isla,  spaced  ,1,\n",
    )
    write_file(
        root,
        3,
        "line_id,date,locale,locale_name,type,transferred,description\n"
        "30,2020-05-06,Local,Alba,Work Day,false,plain\n",
    )


def _manifest(spark, headers):
    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(i, t + dt.timedelta(days=i), h) for i, h in headers.items()],
        "load_id bigint, landed_at timestamp, header string",
    )


HEADER = "line_id,date,type,locale,locale_name,description,transferred\n"


def test_a_moved_holiday_is_off_on_its_observed_day_only(spark):
    rows = [
        ("2020-05-01", "Holiday", "Local", "Alba", "founding", "True"),
        ("2020-05-04", "Transfer", "Local", "Alba", "founding moved", "False"),
        ("2020-05-09", "Work Day", "Local", "Alba", "makes up a bridge", "False"),
        ("2020-06-02", "Transfer", "Local", "Isla", "original unknown", "False"),
        ("2020-06-02", "Holiday", "Local", "Isla", "another", "False"),
    ]
    off = reports.days_off_by_place(cleaning.clean_events(raw_frame(spark, rows)))
    assert sorted(map(tuple, off.collect())) == [("Alba", dt.date(2020, 5, 4), 1), ("Isla", dt.date(2020, 6, 2), 2)]
