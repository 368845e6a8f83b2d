"""Mix sources to target weights by pivotal rounding of fractional copies."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendarium.llm.frames import stored

BUCKET_UNITS = 2_000
FAN_IN = 1_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(units: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source, in a table of (source, source_size, rows, target).

    Sources in code-point order, null last, have the weights in turn.  They
    share `share` times all words by weight, but none gets more than `most`
    times its own; what is over is shared among the rest.  The level of words
    for each unit of weight follows from filling the sources in the order in
    which they reach their limit.
    """
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(Window.partitionBy()) * float(share)
    level = (wanted - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    filled = sizes.withColumn("weight", weight).withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= limit)
    common = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), F.col("level").alias("level")))).over(Window.partitionBy())["level"]
    target = F.when(common.isNull(), limit).otherwise(F.least(limit, common * F.col("weight")))
    return filled.select("source", "source_size", "rows", target.alias("target"))


def pivot(size: np.ndarray, chance: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round all chances but one to 0 or 1, keeping the sum of size x chance.

    One open unit meets the others in turn.  Words move from one to the other
    until one chance is 0 or 1, either way with the probability that keeps
    both expectations; the unsettled unit meets the next.  With the largest
    first, the one left at the end is mostly small.  Returns the chances and
    that last unit.
    """
    chances, sizes, luck = chance.tolist(), size.tolist(), draw.random(len(size)).tolist()
    last = 0
    for unit in range(1, len(sizes)):
        a, b, p, q = sizes[last], sizes[unit], chances[last], chances[unit]
        forth, back = min(a * p, b * (1 - q)), min(b * q, a * (1 - p))
        if forth + back > 0:
            moved = forth if luck[unit] * (forth + back) < back else -back
            p, q = ((0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x) for x in (p - moved / a, q + moved / b))
            chances[last], chances[unit] = p, q
        if not 0 < p < 1:
            last = unit
    return np.array(chances), last


def settle_last(size: np.ndarray, chance: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Change some whole choices so that the words taken come as near to the expected ones as they can.

    Rounding the last unit leaves a difference; from the largest unit to the
    smallest, each one whose change makes it smaller is changed.
    """
    taken, over = taken.copy(), float((size * (taken - chance)).sum())
    for unit in np.argsort(-size, kind="stable").tolist():
        change = size[unit] * (1 - 2 * taken[unit])
        if abs(over + change) < abs(over) - 1e-6:
            taken[unit], over = 1 - taken[unit], over + change
    return taken


def row_hash(documents: DataFrame) -> Column:
    """Hash of all columns of a row, by which rows that differ anywhere are told apart; maps have no hash and are left out."""
    columns = [F.col(f"`{f.name}`") for f in documents.schema.fields if not isinstance(f.dataType, T.MapType)]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def plan_copies(
    documents: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 11,
) -> DataFrame:
    """How many copies of each document a mix takes so that each source gives its target of words.

    One row for each distinct document, by key and `row_hash`, with `rows`, how often it
    occurs, and `copies`, how many the mix takes of those together.  A
    document is copied its expected number of times, rounded up or down.  Each
    bucket of a source settles its own documents and leaves one open; these
    meet in wider and wider groups up to one a source, whose last document is
    rounded to the nearer side and whose small ones make up for the difference: a source's words
    differ from its target by half a document at most.  The key, not the
    layout of the input, decides buckets and draws, so reruns agree.
    Documents without words keep their whole number of expected copies.
    """
    read = documents.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"), row_hash(documents).alias("row_hash"))
    units = stored(read.groupBy("key", "source", "size", "row_hash").agg(F.count(F.lit(1)).alias("rows")), "mix-units")
    targets = stored(source_targets(units, weights, share, most).withColumn("buckets", F.ceil(F.col("rows") / BUCKET_UNITS)), "mix-targets")
    groups = targets.agg(F.max("buckets")).first()[0] or 1
    matched = units.join(_small(targets.withColumnsRenamed({"source": "_source", "rows": "_rows"})), F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_rows")
    expected = F.when(F.col("source_size") > 0, F.col("rows") * F.col("target") / F.col("source_size")).otherwise(0.0)
    matched = matched.withColumn("copies", F.floor(expected + 1e-9)).withColumn("chance", F.greatest(F.lit(0.0), expected - F.col("copies")))
    matched = matched.withColumn("chance", F.when((F.col("size") > 0) & (F.col("chance") > 1e-9), F.col("chance")).otherwise(0.0))
    order = F.xxhash64("key", "row_hash", F.lit(seed))
    level = matched.withColumn("order", order).withColumn("bucket", F.pmod("order", F.col("buckets")))
    schema, done = level.schema, []
    while True:
        root = groups <= 1

        def settle(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([(c, "descending") for c in ("size", "order", "key")])
            size, chance, copies = (rows[c].to_numpy().copy() for c in ("size", "chance", "copies"))
            open_ = np.flatnonzero(chance > 0)
            if len(open_):
                draw = np.random.default_rng([seed, len(open_), rows["order"][int(open_[0])].as_py() & 0xFFFFFFFF])
                found, last = pivot(size[open_].astype(float), chance[open_], draw)
                if root:
                    found[last] = float(found[last] >= 0.5)
                    found = settle_last(size[open_].astype(float), chance[open_], found)
                copies[open_] += (found == 1).astype(np.int64)
                chance[open_] = np.where(found == 1, 0, found)
            for name, values in (("chance", chance), ("copies", copies)):
                rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))
            return rows

        settled = stored(level.groupBy("source", "bucket").applyInArrow(settle, schema), "mix-level")
        done.append(settled.where("chance = 0"))
        if root:
            break
        groups = -(-groups // FAN_IN)
        level = settled.where("chance > 0").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("key", "source", "row_hash", "size", "rows", "source_size", "target", "copies")


def copies_by_row(plan: DataFrame) -> DataFrame:
    """One row for each input row again, with its own number of copies: shares differ by one at most."""
    parts = plan.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(100_000).cast("long")))).hint("rebalance")
    each = parts.withColumn("_row", F.explode(F.sequence("_from", F.least(F.col("_from") + 99_999, F.col("rows") - 1))))
    extra = (F.col("_row") < F.pmod("copies", "rows")).cast("long")
    return each.withColumn("copies", F.floor(F.col("copies") / F.col("rows")) + extra).drop("_from", "_row", "rows")


def take_copies(documents: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: each of the documents that were planned, as often as the plan takes it, with its own columns."""
    place = F.struct(F.col(key).alias("key"), row_hash(documents).alias("row_hash"))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    # Rows of one place are alike in every column, so any of them stands for all.
    marked = documents.select(place.alias("place"), row.alias("row")).dropDuplicates(["place"])
    wanted = plan.where("copies > 0").select(F.struct("key", "row_hash").alias("place"), "copies")
    return marked.join(wanted, "place").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def _small(table: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Broadcast a stored table if a count shows that it is small; a larger one is joined by shuffle."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table
