"""Due dates and sales beside a small made-up calendar."""

import datetime as dt

import pytest

from calendarium.operators import trade
from calendarium.schemas import CLEANED_SCHEMA

PLACES = [(1, "Freedonia", "National", None), (2, "Alba", "Regional", 1), (3, "Port Alba", "Local", 2)]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture()
def calendar(spark, workdir):
    entries = [
        ("2020-01-06", "Holiday", "National", "Freedonia", "Kings", False),
        ("2020-01-07", "Holiday", "Regional", "Alba", "Alba Day", False),
        ("2020-01-11", "Work Day", "Local", "Port Alba", "Make-Up", False),
        ("2020-01-08", "Holiday", "National", "Freedonia", "Moved", True),
        ("2020-01-13", "Holiday", "National", "Freedonia", "Kings", False),
    ]
    rows = [(day(d), *rest, day(d).year, day(d).month, "", "") for d, *rest in entries]
    places = spark.createDataFrame(PLACES, "place_id long, place_name string, locale string, parent_id long")
    return spark.createDataFrame(rows, CLEANED_SCHEMA), places


def test_due_dates_respect_holidays_and_make_up_work(spark, calendar):
    orders = [(n, place, day("2020-01-03")) for n, place in enumerate((1, 2, 3, None))]
    orders += [(4, 3, None), (5, 3, day("2020-01-10")), (6, 1, day("2031-05-03"))]
    table = spark.createDataFrame(orders, "key long, place_id long, ordered date")
    due = lambda days: {r.key: str(r.due) for r in trade.due_dates(table, *calendar, days).collect()}
    assert due(1) == {0: "2020-01-07", 1: "2020-01-08", 2: "2020-01-08", 5: "2020-01-11", 6: "2031-05-05"}
    assert due(4) == {0: "2020-01-10", 1: "2020-01-14", 2: "2020-01-11", 5: "2020-01-16", 6: "2031-05-08"}
    last = table.where("key < 3")
    assert {r.key: str(r.due) for r in trade.due_dates(last, *calendar, 5).collect()} == {0: "2020-01-14", 1: "2020-01-15", 2: "2020-01-14"}
    none = trade.due_dates(table.limit(0), *calendar)
    assert none.columns == ["key", "place_id", "ordered", "due"] and none.count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        trade.due_dates(table, *calendar, 0)


def test_sales_around_holidays_count_days_without_sales(spark, calendar):
    sales = [("2020-01-05", 10.0), ("2020-01-06", 5.0), ("2020-01-06", 1.0), ("2020-01-13", 2.0), ("2020-01-14", None)]
    table = spark.createDataFrame([(day(d), a) for d, a in sales] + [(None, 9.0)], "date date, amount double")
    got = {r.day_offset: (r.description, r.days, r.sales, r.usual) for r in trade.sales_around_holidays(calendar[0], table, 1).collect()}
    # The span ends on the 13th: only the first holiday has a day after it.
    assert got == {-1: ("Kings", 2, 5.0, 5.0), 0: ("Kings", 2, 4.0, 4.0), 1: ("Kings", 1, 0.0, 0.0)}
    assert trade.sales_around_holidays(calendar[0], table.limit(0)).count() == 0
