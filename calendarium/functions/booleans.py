"""Boolean coercion of flag text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased texts that mean true; every other value, null included, is false.
TRUE_TEXTS = ("true", "1")


def coerce_boolean(c: Column) -> Column:
    """True exactly when the lower-cased, untrimmed text is 'true' or '1'.

    The text is not trimmed, so ' true' is false; 'yes', 't' and '1.0' are
    false too.  Spark's own boolean cast would accept all three.
    """
    return F.coalesce(F.lower(c.cast("string")).isin(*TRUE_TEXTS), F.lit(False))
