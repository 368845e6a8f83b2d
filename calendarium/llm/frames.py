"""Shared steps of the operators: held-out rows, bounded samples, text maps, stored tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendarium.llm.textcodes import text_blocks
from calendarium.session import new_run_location


def held_out(key: Column) -> Column:
    """True for the quarter of keys kept out of training; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def bounded_sample(rows: DataFrame, by: str, key: str, most: int) -> DataFrame:
    """About `most` rows of each value of `by`, or all where there are fewer.

    Rows are chosen by a hash of their key, so reruns choose alike.  The
    counts come from a scan of the two columns alone.
    """
    counts = {r[by]: r["count"] for r in rows.groupBy(by).count().collect()}
    chance = F.lit(0.0)
    for value, count in counts.items():
        chance = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(min(1.0, most / count))).otherwise(chance)
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < chance)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows once to the shared work folder and read them back, cutting their lineage."""
    path = new_run_location(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, groups: list[str], order: list[Column], place: str = "place") -> DataFrame:
    """Number the rows of each group from 0 in the given order, without a gap.

    Rows are sorted over all tasks by range and stored; each task's part of a
    group is moved on by the rows before it, so no task holds a whole group.
    Null is a group like any other.  Rows that tie are numbered in any order.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + order + [F.col("_tie")]
    spread = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(spread.drop("_tie").withColumn("_id", F.monotonically_increasing_id()), "numbered")
    # The upper bits of the id are the task, the lower ones count its rows.
    task = F.shiftright("_id", 33)
    parts = placed.groupBy(*groups, task.alias("_part")).agg(F.count(F.lit(1)).alias("_count"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_first")
    starts = parts.select(*[F.col(g).alias(f"_{g}") for g in groups], "_part", moved.alias("_moved"))
    same = task == F.col("_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return placed.join(starts, same).withColumn(place, F.col("_id") + F.col("_moved")).select(*rows.columns, place)


def map_texts(
    rows: DataFrame,
    text: str,
    fields: list[T.StructField],
    measure: Callable[[np.ndarray, np.ndarray], list],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns worked out from each text, one Arrow batch at a time.

    `measure` gets a block's bytes and offsets (see `textcodes`) and returns
    one array for each field.  `keep` names the input columns to return, all
    by default; one that has a new field's name gives way to it.
    """
    names = {f.name for f in fields}
    kept = [c for c in (rows.columns if keep is None else keep) if c not in names]
    kinds = [to_arrow(f.dataType) for f in fields]

    def run(column: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in text_blocks(column):
            found = [pa.array(values, kind) for values, kind in zip(measure(data, offsets), kinds)]
            parts.append(pa.StructArray.from_arrays(found, names=[f.name for f in fields]))
        return pa.concat_arrays(parts) if parts else pa.array([], to_arrow(T.StructType(fields)))

    # Only the text goes to Python; being called nondeterministic keeps the
    # optimiser from working it out once for each use.
    measured = F.arrow_udf(run, T.StructType(fields)).asNondeterministic()
    source = rows.select(*[F.col(f"`{c}`") for c in kept], measured(F.col(f"`{text}`").cast("string")).alias("_measured"))
    return source.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"_measured.`{f.name}`") for f in fields])


def to_arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
