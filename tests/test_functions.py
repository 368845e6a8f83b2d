import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from calendarium.functions import (
    NULL_TOKENS,
    WHITESPACE,
    coerce_boolean,
    day_name,
    format_date,
    month_name,
    null_if_token,
    parse_date,
    standardise,
    strip_space,
    title_case,
)
from calendarium.functions.text import MARK, title_case_by_runs


def column_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens_are_exact(spark):
    values = list(NULL_TOKENS) + [" NA", "na", "none", "  ", "\t", "N/A ", None, "x"]
    out = column_values(spark, values, null_if_token)
    assert out[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS) :] == [" NA", "na", "none", "  ", "\t", "N/A ", None, "x"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2014-3-2", dt.date(2014, 3, 2)),
        ("2014-03-02", dt.date(2014, 3, 2)),
        ("2016-02-29", dt.date(2016, 2, 29)),
        ("0001-01-01", dt.date(1, 1, 1)),
        ("9999-12-31", dt.date(9999, 12, 31)),
        ("2015-02-29", None),
        ("2015-02-30", None),
        ("0000-01-01", None),
        ("2014-13-01", None),
        ("2014-00-10", None),
        ("2014-01-00", None),
        (" 2014-01-01", None),
        ("2014-01-01 ", None),
        ("2014-01-01\n", None),
        (" 2014-01-01", None),
        ("+2014-01-01", None),
        ("-2014-01-01", None),
        ("14-01-01", None),
        ("12012-03-02", None),
        ("2014-01-01 10:00:00", None),
        ("29/06/2014", None),
        ("2014/01/01", None),
        ("Dec 25 2014", None),
        ("２０１４-01-01", None),
        ("NA", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    assert column_values(spark, [text], parse_date) == [expected]


def test_date_names_and_iso(spark):
    days = [dt.date(2012, 3, 2), dt.date(5, 1, 9), dt.date(2016, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(month_name(F.col("d")), day_name(F.col("d")), format_date(F.col("d"))).collect()
    expected = [(d.strftime("%B"), d.strftime("%A"), f"{d.year:04d}-{d.month:02d}-{d.day:02d}") for d in days]
    assert [tuple(r) for r in rows] == expected
    assert expected[0] == ("March", "Friday", "2012-03-02")


def test_iso_text_parses_back(spark):
    df = spark.createDataFrame([("2014-3-2",), ("2016-2-29",), ("0999-12-1",)], "t string")
    out = df.select(parse_date(format_date(parse_date(F.col("t")))).alias("a"), parse_date(F.col("t")).alias("b"))
    assert all(r.a == r.b for r in out.collect())


def test_coerce_boolean(spark):
    values = ["True", "TRUE", "true", "1", "False", "0", "yes", "t", "1.0", " true", "true ", "NA", "", None]
    expected = [True, True, True, True, False, False, False, False, False, False, False, False, False, False]
    assert column_values(spark, values, coerce_boolean) == expected


def test_strip_removes_every_unicode_space(spark):
    padded = WHITESPACE + "a b" + WHITESPACE
    assert column_values(spark, [padded, "​ x"], strip_space) == ["a b", "​ x"]


TITLE_CASES = [
    "cup: north-south, o'neil's 1st",
    "new year",
    "NEW YEAR",
    "ßtraße",
    "straße",
    "ẞig",
    "ΟΔΟΣ",
    "ΑΣ",
    "ǆemal",
    "ﬁsh",
    "ŉx",
    "1ªb",
    "año nuevo",
    "İstanbul",
    "x_y 1st",
    "a\tb c",
    "villa telbribel d'amaro",
    "Été Nights of Fenvenqui - Day 4",
    "",
    f"a{MARK}b",
    f"a{MARK} b",
    f"{MARK}\u0001x",
]


@pytest.mark.parametrize("text", TITLE_CASES)
def test_title_case_matches_python(spark, text):
    assert column_values(spark, [text], title_case) == [text.title()]
    assert column_values(spark, [text], title_case_by_runs) == [text.title()]


def test_standardise_null_and_spaces(spark):
    assert column_values(spark, [None, "   ", "　holiday\t"], standardise) == [None, "", "Holiday"]


LETTERS = st.text(
    alphabet=st.sampled_from(list("abcXYZ ßẞéÉíÍøØæÆΑαΝνΣσςΤτΧχύΎ'-+:.1 _.\t 　") + [MARK, "\u0001"]),
    max_size=24,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(LETTERS, min_size=1, max_size=20))
def test_standardise_property(spark, texts):
    got = column_values(spark, texts, standardise)
    assert got == [t.strip().title() for t in texts]


def test_standardise_is_idempotent(spark):
    once = column_values(spark, TITLE_CASES, standardise)
    twice = column_values(spark, once, standardise)
    assert once == twice


def test_title_case_without_icu_case_mappings(spark):
    texts = ["ßtraße ßa", "ﬁsh", "ŉx", "İstanbul", "o'neil's"]
    spark.conf.set("spark.sql.icu.caseMappings.enabled", "false")
    try:
        got = column_values(spark, texts, title_case)
    finally:
        spark.conf.set("spark.sql.icu.caseMappings.enabled", "true")
    assert got == [t.title() for t in texts]
