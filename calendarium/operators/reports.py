"""The monthly summary fact table and the count and top-k reports.

Counts are of rows, not of days off: a moved holiday and its transfer row
both count, and a make-up Work Day counts like any other type.  Ties in the
reports are broken by the group value, ascending, so results are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calendarium.schemas import SUMMARY_COLUMNS, SUMMARY_KEYS

SAMPLE_REPORTS = ("by_type", "by_locale", "by_year", "top_months")


def monthly_summary(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per year, month, month name, type and locale; only groups that occur."""
    return (
        cleaned.groupBy(*SUMMARY_KEYS)
        .agg(F.count(F.lit(1)).alias("holiday_count"))
        .select(*SUMMARY_COLUMNS)
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """The summary ordered by year, month, type and locale (a range shuffle of a small table)."""
    return summary.orderBy("year", "month", "type", "locale")


def _count_by(cleaned: DataFrame, column: str) -> DataFrame:
    return cleaned.groupBy(column).agg(F.count(F.lit(1)).alias("total"))


def count_by_type(cleaned: DataFrame) -> DataFrame:
    """Rows per cleaned type, largest first, ties by type."""
    return _count_by(cleaned, "type").orderBy(F.desc("total"), F.asc("type"))


def count_by_locale(cleaned: DataFrame) -> DataFrame:
    """Rows per cleaned locale, largest first, ties by locale."""
    return _count_by(cleaned, "locale").orderBy(F.desc("total"), F.asc("locale"))


def count_by_year(cleaned: DataFrame) -> DataFrame:
    """Rows per calendar year, earliest first."""
    return _count_by(cleaned, "year").orderBy("year")


def top_months(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The k month names with most rows over all years; ties by month name.

    The limit is the feature: Spark plans it as a top-k over the partial
    counts, which never hold more than twelve month names.
    """
    return _count_by(cleaned, "month_name").orderBy(F.desc("total"), F.asc("month_name")).limit(k)


def sample_reports(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The four reports as one table of (report, key, total), each in its own order.

    All four counts come from one scan of the cleaned table: a grouping-sets
    aggregate with map-side partial counts.  Only the small per-group result
    is ranked and sorted.
    """
    sets = [[F.col("type")], [F.col("locale")], [F.col("year")], [F.col("month_name")]]
    g = cleaned.groupingSets(sets, "type", "locale", "year", "month_name").agg(
        F.grouping_id("type", "locale", "year", "month_name").alias("_gid"),
        F.count(F.lit(1)).alias("total"),
    )
    report = (
        F.when(F.col("_gid") == 7, "by_type")
        .when(F.col("_gid") == 11, "by_locale")
        .when(F.col("_gid") == 13, "by_year")
        .otherwise("top_months")
    )
    key = F.coalesce(F.col("type"), F.col("locale"), F.col("year").cast("string"), F.col("month_name"))
    # Report order, then within a report: year ascending for by_year, else total descending.
    first = F.when(F.col("report") == "by_year", F.col("year").cast("bigint")).otherwise(-F.col("total"))
    labelled = g.select(report.alias("report"), key.alias("key"), "total", "year").withColumn("_first", first)
    ranked = labelled.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("report").orderBy("_first", "key"))
    )
    kept = ranked.where((F.col("report") != "top_months") | (F.col("_rank") <= k))
    rank_of_report = F.array_position(F.array(*[F.lit(r) for r in SAMPLE_REPORTS]), F.col("report"))
    return kept.orderBy(rank_of_report, "_rank").select("report", "key", "total")


DAY_OFF_TYPES = ("Holiday", "Additional", "Bridge", "Transfer")


def is_day_off() -> Column:
    """Whether a cleaned entry gives a day off."""
    return ~F.col("transferred") & F.col("type").isin(*DAY_OFF_TYPES)


def days_off_by_place(cleaned: DataFrame) -> DataFrame:
    """Each place and day that is off, with the number of entries that say so.

    A moved holiday is off on the day of its transfer entry only, whether or
    not its original entry is known; events and work days change nothing.
    """
    off = cleaned.where(is_day_off())
    return off.groupBy("locale_name", "date").agg(F.count(F.lit(1)).alias("entries"))
