"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calendarium.llm.frames import stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key; with one shard more a key stays or moves to the new one.

    Each key jumps ahead through the shard numbers by pseudo-random steps and
    ends at its last place below `shards`.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.int64).view(np.uint64).copy()
    place, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while (moving := np.flatnonzero(ahead < shards)).size:
        place[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = np.minimum((place[moving] + 1) * step, 1 << 62).astype(np.int64)
    return place


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key of any type; null is a key like any other."""

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards).astype(np.int32))

    return place(F.xxhash64(key))


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    Rows are stored first, so their places in the stored files are fixed.
    Each file's rows of a shard are numbered by themselves and moved on by
    the count in the files before it: no task holds a whole shard.
    """
    placed = stored(rows, "shards").select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = placed.groupBy(shard, "_file").agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy(shard).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_file", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_place", F.row_number().over(Window.partitionBy(shard, "_file").orderBy("_row")))
    return numbered.join(starts, [shard, "_file"]).withColumn(slot, (F.col("_start") + F.col("_place") - 1).cast("long")).select(*rows.columns, slot)
