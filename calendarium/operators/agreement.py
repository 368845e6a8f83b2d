"""Settling what several senders say about one entry, and what was known on which day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calendarium.functions import strip_space
from calendarium.operators.cleaning import clean_copies, first_copies, convert_types, order_struct, standardise_text
from calendarium.schemas import SUMMARY_KEYS

ENTRY = ("date", "locale_name", "description")
VERSION = ("type", "locale", "transferred")
# Names are stripped, so no sender has this one.
UNLISTED = " "


def agreed_calendar(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per cleaned day, place and description, with the type, locale and flag that most senders give.

    Every copy counts, but a sender has one vote for each version it sent, however often it
    sent it.  Lines of unlisted loads are one more sender.  A tie goes to the
    version with the earliest line.  Lines are first reduced to one row per version
    and sender, so an entry with very many copies is no burden; these few rows are
    brought together by entry once, for all the counts that follow.
    """
    senders = loads.select("load_id", F.lower(strip_space(F.col("sender"))).alias("sender"))
    copies = clean_copies(raw).join(senders, "load_id", "left").withColumn("sender", F.coalesce("sender", F.lit(UNLISTED)))
    votes = copies.groupBy(*ENTRY, *VERSION, "sender").agg(F.min(order_struct()).alias("first")).repartition(*ENTRY)
    # Numbering each sender's versions of an entry lets the sums below count every sender once.
    nth = F.row_number().over(Window.partitionBy(*ENTRY, "sender").orderBy("first"))
    versions = votes.withColumn("new", (nth == 1).cast("bigint")).groupBy(*ENTRY, *VERSION).agg(
        F.count(F.lit(1)).alias("votes"), F.sum("new").alias("senders"), F.min("first").alias("first")
    )
    best = F.min_by(F.struct(*VERSION), F.struct(-F.col("votes"), F.col("first"))).alias("best")
    entries = versions.groupBy(*ENTRY).agg(
        best, F.max("votes").alias("votes"), F.sum("senders").alias("senders"), F.count(F.lit(1)).alias("versions")
    )
    return entries.select(*ENTRY, "best.*", "votes", "senders", "versions")


def summary_history(raw: DataFrame) -> DataFrame:
    """Every state that each group of the monthly summary has had, with the days from which and to which it held.

    The rows valid on a day are the monthly summary of all lines landed by the
    end of that day; those with no ``valid_to`` are the present summary.  Counts
    are added up per group and day before they are put in order.
    """
    kept = standardise_text(convert_types(first_copies(raw)))
    daily = kept.groupBy(*SUMMARY_KEYS, F.col("landed_at").cast("date").alias("valid_from")).agg(F.count(F.lit(1)).alias("added"))
    group = Window.partitionBy(*SUMMARY_KEYS).orderBy("valid_from")
    return daily.select(
        *SUMMARY_KEYS,
        "valid_from",
        F.lead("valid_from").over(group).alias("valid_to"),
        F.sum("added").over(group).alias("holiday_count"),
    )
