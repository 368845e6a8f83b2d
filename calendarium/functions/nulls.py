"""Null tokens of CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The texts that CSV feeds use for a missing value; a field equal to one of
# them, exactly, case and spaces included, means null.  These are the default
# NA values of pandas' CSV reader.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_null_token(c: Column) -> Column:
    """True when the text is exactly one of the null tokens; null for null."""
    return c.isin(*NULL_TOKENS)


def null_if_token(c: Column) -> Column:
    """The text, or null when it is null or a null token."""
    return F.when(~is_null_token(c), c)
