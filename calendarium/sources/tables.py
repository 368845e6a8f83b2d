"""Reading the calendar's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENTS = "holiday_events"
LOADS = "holiday_loads"
PLACES = "place_names"

# How stored tables are packed: about a third smaller than by Spark's default.
CODEC = "zstd"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS)


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOADS)


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLACES)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet data at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
