"""Cleaning of landed calendar lines, one lazy DataFrame step at a time.

The order of the steps is part of the result.  Null tokens become nulls,
rows missing a required value are dropped, defaults are filled, and only then
are copies removed, comparing raw text.  Dates are validated after
deduplication, so an invalid first copy does not let a later copy survive,
and text is standardised last, so 'new year' and 'NEW YEAR' both survive and
then become equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calendarium.functions import (
    coerce_boolean,
    day_name,
    month_name,
    null_if_token,
    parse_date,
    standardise,
)
from calendarium.schemas import (
    CLEANED_COLUMNS,
    DEDUP_KEY,
    DEFAULTS,
    READING_ORDER,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    VALUE_COLUMNS,
)

# Reading order with the line id as a last tie-break, so the survivor of a
# group never depends on how the data happens to be partitioned.
ORDER = (*READING_ORDER, "line_id")


def null_tokens(df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Replace null tokens by nulls in the given text columns; other columns pass."""
    wanted = set(columns)
    return df.select(*[null_if_token(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def missing_condition(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """True when any required column is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def drop_missing(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop a row when any required column is null; spaces count as present."""
    return df.na.drop(how="any", subset=list(columns))


def fill_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Fill nulls of optional text columns with their default text."""
    return df.na.fill(dict(DEFAULTS if defaults is None else defaults))


def order_struct(order: Sequence[str] = ORDER) -> Column:
    """The reading order as one comparable value."""
    return F.struct(*[F.col(c) for c in order])


def dedup_keep_first(
    df: DataFrame, key: Sequence[str] = DEDUP_KEY, order: Sequence[str] = ORDER
) -> DataFrame:
    """Keep the first row in reading order of each group of equal raw key texts.

    Planned as a ranked window with ``row_number() = 1``, which Spark turns
    into a group limit on both sides of the shuffle: each map task forwards
    at most one row per key, so a key holding a third of all rows costs no
    more shuffle than any other.  A 64-bit hash of the key leads the
    partition keys: it spreads the key over the shuffle and gives the sorts a
    discriminating prefix, while the texts themselves keep the grouping exact.
    """
    w = Window.partitionBy(F.xxhash64(*key), *key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def valid_date(df: DataFrame) -> Column:
    return parse_date(F.col("date")).isNotNull()


def drop_invalid_dates(df: DataFrame) -> DataFrame:
    """Drop rows whose date text is not a real year-month-day date."""
    return df.where(valid_date(df))


def convert_types(df: DataFrame) -> DataFrame:
    """Typed date and flag, plus year, month and full English month and weekday names.

    Rows whose date does not parse are dropped here too.
    """
    parsed = df.withColumn("date", parse_date(F.col("date"))).where(F.col("date").isNotNull())
    return parsed.select(
        *[c for c in df.columns if c not in ("date", "transferred")],
        F.col("date"),
        coerce_boolean(F.col("transferred")).alias("transferred"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        month_name(F.col("date")).alias("month_name"),
        day_name(F.col("date")).alias("day_of_week"),
    )


def standardise_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip outer white space of the text columns and put them in title case."""
    wanted = set(columns)
    return df.select(*[standardise(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def complete_lines(raw: DataFrame) -> DataFrame:
    """Lines with null tokens made null that have all required values, defaults filled; copies stay."""
    return fill_defaults(drop_missing(null_tokens(raw)))


def first_copies(raw: DataFrame) -> DataFrame:
    """Rows that survive null tokens, missing values, defaults and deduplication."""
    return dedup_keep_first(complete_lines(raw))


def clean_copies(raw: DataFrame) -> DataFrame:
    """Every complete line with a real date, typed and standardised; copies and other columns stay."""
    return standardise_text(convert_types(complete_lines(raw)))


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw calendar lines to the cleaned calendar table (ten columns, no key).

    ``raw`` needs line_id, the reading-order columns and the six value
    columns as text.
    """
    kept = first_copies(raw)
    return standardise_text(convert_types(kept)).select(*CLEANED_COLUMNS)
