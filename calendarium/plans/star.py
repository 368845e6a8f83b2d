"""The calendar for dashboards: rows at their listed places, and a star of one fact table and two dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calendarium.functions import day_name, month_name
from calendarium.operators.conformance import conform_places, unknown_places
from calendarium.operators.observance import place_closure
from calendarium.plans.batch import cleaned_events
from calendarium.session import new_run_location
from calendarium.sources.tables import read_places, write_parquet

UNKNOWN_PLACE = 0


def date_key(day: str) -> Column:
    """A day as a number: year, month, day."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).alias("date_key")


def day_dimension(rows: DataFrame) -> DataFrame:
    """Every day of the years from the earliest to the latest of `rows`; none without rows."""
    span = rows.agg(F.min("year").alias("first"), F.max("year").alias("last")).where("first is not null")
    days = F.sequence(F.make_date("first", F.lit(1), F.lit(1)), F.make_date("last", F.lit(12), F.lit(31)))
    day = F.col("date")
    return span.select(F.explode(days).alias("date")).select(
        date_key("date"), "date", F.year(day).alias("year"), F.month(day).alias("month"), month_name(day).alias("month_name"), day_name(day).alias("day_of_week")
    )


def place_dimension(places: DataFrame) -> DataFrame:
    """Every listed place, numbered from 1 by its id, with its province and country; 0 is any unknown place.

    Province and country are the regional and the national place at or above it.
    """
    numbered = places.select("*", F.row_number().over(Window.orderBy("place_id")).cast("bigint").alias("place_key"))
    higher = places.select(F.col("place_id").alias("above"), F.col("place_name").alias("name"), F.col("locale").alias("level"))
    named = lambda level: F.min_by("name", F.when(F.col("level") == level, F.col("above")))
    above = place_closure(places).join(higher, "above").groupBy("place_id").agg(named("Regional").alias("province"), named("National").alias("country"))
    columns = ["place_key", "place_id", "place_name", "locale", "province", "country"]
    listed = numbered.join(above, "place_id", "left").select(*columns)
    unknown = places.sparkSession.createDataFrame([(UNKNOWN_PLACE, None, "Unknown", None, None, None)], listed.schema)
    return listed.unionByName(unknown)


def fact_table(conformed: DataFrame, place_rows: DataFrame) -> DataFrame:
    """Entries and moved entries for each day, place and type."""
    keys = place_rows.where("place_id is not null").select("place_id", "place_key")
    counts = conformed.groupBy("date", "place_id", "type").agg(F.count(F.lit(1)).alias("entries"), F.count_if("transferred").alias("moved"))
    keyed = counts.join(keys, "place_id", "left")
    place_key = F.when(F.col("place_id").isNull(), F.lit(UNKNOWN_PLACE)).otherwise(F.col("place_key"))
    return keyed.select(date_key("date"), place_key.cast("bigint").alias("place_key"), "type", "entries", "moved")


def publish_star(conformed: DataFrame, places: DataFrame, base: str) -> DataFrame:
    """Replace the tables `days`, `places` and `entries` under `base`; return the entries.

    The dimensions are written first.  An entry whose day or place they lack fails the run, and the
    entries of an earlier run then stay.
    """
    days = write_parquet(day_dimension(conformed), f"{base}/days")
    place_rows = write_parquet(place_dimension(places), f"{base}/places")
    facts = fact_table(conformed, place_rows)
    check_keys(facts, days, place_rows)
    return write_parquet(facts, f"{base}/entries")


def check_keys(facts: DataFrame, days: DataFrame, places: DataFrame) -> None:
    """Raise if a fact has a key that its dimension lacks."""
    for dimension, key in ((days, "date_key"), (places, "place_key")):
        lost = facts.join(dimension, key, "left_anti").select(key).first()
        if lost:
            raise ValueError(f"{key} {lost[0]} is in no dimension row")


def _conformed(spark: SparkSession, data_dir: str, out: str, max_edits: int) -> DataFrame:
    cleaned = write_parquet(cleaned_events(spark, data_dir), f"{out}/holidays_cleaned")
    return write_parquet(conform_places(cleaned, read_places(spark, data_dir), max_edits), f"{out}/holidays_conformed")


def conformed_calendar(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Store the cleaned rows at their listed places, and beside them the names that no place has."""
    out = new_run_location(spark, "conform_places")
    conformed = _conformed(spark, data_dir, out, max_edits)
    write_parquet(unknown_places(conformed), f"{out}/unknown_places")
    return conformed


def star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star of the calendar; returns its entries."""
    out = new_run_location(spark, "publish_star")
    return publish_star(_conformed(spark, data_dir, out, 2), read_places(spark, data_dir), f"{out}/star")
