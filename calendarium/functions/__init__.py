"""Column functions: each takes and returns a Spark Column and runs inside the JVM."""

from calendarium.functions.booleans import coerce_boolean
from calendarium.functions.dates import date_parts, day_name, format_date, month_name, parse_date
from calendarium.functions.nulls import NULL_TOKENS, is_null_token, null_if_token
from calendarium.functions.text import WHITESPACE, is_blank, standardise, strip_space, title_case

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "coerce_boolean",
    "date_parts",
    "day_name",
    "format_date",
    "is_blank",
    "is_null_token",
    "month_name",
    "null_if_token",
    "parse_date",
    "standardise",
    "strip_space",
    "title_case",
]
