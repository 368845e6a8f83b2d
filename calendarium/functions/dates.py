"""Strict year-month-day dates and the calendar attributes derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four ASCII digits, a hyphen, one or two digits, a hyphen, one or two digits,
# and nothing else (\z: no trailing line break either).
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(c: Column) -> Column:
    """Parse year-month-day text into a date; anything else becomes null.

    The shape check comes first because the date parser alone is lenient: it
    accepts signs, five-digit years and year zero.  The parser then rejects
    days that do not exist, such as 2015-02-29.
    """
    valid_shape = c.rlike(DATE_SHAPE) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(valid_shape, F.try_to_date(c, "yyyy-M-d"))


def date_parts(d: Column) -> tuple[Column, Column]:
    """Integer year and month of a date."""
    return F.year(d), F.month(d)


def month_name(d: Column) -> Column:
    """Full English month name, such as March."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name, such as Friday."""
    return F.date_format(d, "EEEE")


def format_date(d: Column) -> Column:
    """Zero-padded ISO text: four-digit year, two-digit month and day."""
    return F.date_format(d, "yyyy-MM-dd")
