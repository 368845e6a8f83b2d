"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calendarium.llm.frames import stored

BLOCK = 250
FINDS = 16


def usable(vector: Column) -> Column:
    """True for a vector with a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(rows: DataFrame, vector: str, name: str) -> DataFrame:
    """Put each vector's direction in half precision beside it: a quarter of the bytes to shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            full = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
            full = full / np.abs(full).max(axis=1, keepdims=True) if len(column) else full
            half = (full / np.linalg.norm(full, axis=1, keepdims=True)).astype(np.float16)
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array([v.tobytes() for v in half], pa.binary())], names=[*kept, name])

    kept = [c for c in rows.columns if c != vector]
    schema = ", ".join([f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept] + [f"{name} binary"])
    return rows.select(*kept, vector).mapInArrow(pack, schema)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _best(scores: np.ndarray, ids: np.ndarray, most: int, floor: np.ndarray | None = None) -> pa.Table:
    """The `most` best others of each row of a square score matrix, as (id, near, score), those over its floor."""
    np.fill_diagonal(scores, -np.inf)
    most = min(most, len(ids) - 1)
    if most < 1:
        return pa.table({"id": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "score": pa.array([], pa.float32())})
    at = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    found = np.take_along_axis(scores, at, 1).astype(np.float32)
    good = np.ones(found.shape, bool) if floor is None else found > floor[:, None]
    return pa.table({"id": np.repeat(ids, good.sum(axis=1)), "near": ids[at][good], "score": found[good]})


def first_graph(points: DataFrame, degree: int, tables: int, seed: int) -> DataFrame:
    """Neighbours within cells of random hyperplanes; a crowded cell is split into blocks of about `BLOCK`, differently in each table."""
    bits = max(0, int(np.ceil(np.log2(max(1, points.count() / BLOCK)))))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], tables * bits)) if len(vectors) else np.zeros((0, 0))
            side = (vectors @ planes > 0).reshape(len(vectors), tables, bits) if len(vectors) else np.zeros((0, tables, bits))
            code = (side * (1 << np.arange(bits))).sum(axis=2) * tables + np.arange(tables)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(code.astype(np.int64)), pa.list_(pa.int64()))], names=["id", "cells"])

    placed = points.select("id", "unit").mapInArrow(cells, "id long, cells array<long>").select("id", F.explode("cells").alias("cell"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = placed.join(sizes, "cell").select("id", F.xxhash64("cell", F.pmod(F.xxhash64("id", "cell"), "blocks")).alias("block"))

    def near(block: pa.Table) -> pa.Table:
        vectors = _matrix(block["unit"])
        return _best(vectors @ vectors.T, block["id"].to_numpy(), degree // 2)

    found = blocks.join(points.select("id", "unit"), "id").groupBy("block").applyInArrow(near, "id long, near long, score float")
    return stored(_nearest(found, degree), "graph")


def _nearest(edges: DataFrame, degree: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("score"), "near")
    return edges.groupBy("id", "near").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= degree).drop("rank")


def descend(points: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """One round of NN-descent: the neighbours of each point, either way, meet and are compared.

    Of the points that name a popular point as neighbour its `degree` nearest
    take part; each member brings home its best finds that are nearer than
    the last of its present neighbours.
    """
    back = _nearest(graph.select(F.col("near").alias("id"), F.col("id").alias("near"), "score"), degree)
    around = graph.select("id", "near").union(back.select("id", "near")).distinct()

    def meet(group: pa.Table) -> pa.Table:
        vectors = _matrix(group["unit"])
        return _best(vectors @ vectors.T, group["near"].to_numpy(), FINDS, group["floor"].to_numpy())

    last = graph.groupBy("id").agg(F.when(F.count(F.lit(1)) >= degree, F.min("score")).otherwise(-2).cast("float").alias("floor"))
    unit = points.join(last, "id", "left").select(F.col("id").alias("near"), "unit", F.coalesce("floor", F.lit(-2.0).cast("float")).alias("floor"))
    found = around.join(unit, "near").groupBy("id").applyInArrow(meet, "id long, near long, score float")
    return stored(_nearest(graph.union(found), degree), "graph")


def build_graph(points: DataFrame, degree: int = 32, tables: int = 14, rounds: int = 10, settled: float = 0.02, seed: int = 5) -> DataFrame:
    """Neighbour graph (id, near, score) of points (id, unit); ends when a round changes few edges.

    The first graph only gives the rounds a start: its blocks stay small
    however many points there are.  Where vectors have many independent
    directions, a much smaller degree leaves the rounds standing still.
    """
    graph = first_graph(points, degree, tables, seed)
    for _ in range(rounds):
        better = descend(points, graph, degree)
        new = better.join(graph, ["id", "near"], "left_anti").count()
        graph = better
        if new <= settled * graph.count():
            break
    return graph


def cosine(a: Column, b: Column) -> Column:
    """Cosine in double precision."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def search(queries: DataFrame, points: DataFrame, graph: DataFrame, beam: int = 128, steps: int = 12) -> DataFrame:
    """Greedy graph search for queries (query, asked) that are points themselves.

    Each query keeps its `beam` best points so far; every step looks at the
    neighbours, either way, of those not looked at yet, until none is left.
    Returns (query, near).
    """
    degree = graph.groupBy("id").count().agg(F.max("count")).first()[0] or 1
    back = _nearest(graph.select(F.col("near").alias("id"), F.col("id").alias("near"), "score"), degree)
    links = stored(graph.select(F.col("id").alias("from"), "near").union(back.select("id", "near")).distinct(), "links")
    unit = points.select(F.col("id").alias("near"), "unit")
    pool = queries.select("query", F.col("query").alias("near"), F.lit(1.0).cast("float").alias("score"), F.lit(False).alias("seen"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "near")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum("ij,ij->i", _matrix(batch.column(2)), _matrix(batch.column(3))) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float32())], names=["query", "near", "score"])

    for _ in range(steps):
        open_ = pool.where("not seen").select("query", F.col("near").alias("from"))
        new = open_.join(links, "from").select("query", "near").distinct().join(pool, ["query", "near"], "left_anti")
        pairs = new.join(unit, "near").join(queries, "query").select("query", "near", "unit", "asked")
        scored = pairs.mapInArrow(score, "query long, near long, score float").withColumn("seen", F.lit(False))
        merged = pool.withColumn("seen", F.lit(True)).union(scored).withColumn("rank", F.row_number().over(best))
        pool = stored(merged.where(F.col("rank") <= beam).drop("rank"), "beam")
        if not pool.where("not seen").limit(1).count():
            break
    return pool.select("query", "near")


def nearest_rows(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", most: int = 5) -> DataFrame:
    """The `most` rows nearest to each query row by cosine: query_id, rank, the key and score.

    Rows with the same vector are one point of the graph, so a vector that
    many rows share crowds out nothing; ties go to the smaller key.  Vectors
    that are null, zero or have null or non-finite components take no part.
    All vectors must have one length.
    """
    good = rows.where(usable(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).alias("vector"), is_query.alias("asks"))
    good = good.withColumn("point", F.xxhash64("vector"))
    first = Window.partitionBy("point").orderBy("key")
    members = stored(good.drop("asks").withColumn("place", F.row_number().over(first)).where(F.col("place") <= most + 1), "members")
    points = stored(unit_vectors(members.where("place = 1").select(F.col("point").alias("id"), "vector"), "vector", "unit"), "points")
    asked = stored(good.where("asks").select(F.col("key").alias("query_id"), F.col("vector").alias("asked"), F.col("point").alias("query")), "queries")
    found = search(points.join(asked.select("query").distinct(), points["id"] == F.col("query")).select("query", F.col("unit").alias("asked")), points, build_graph(points))
    near = asked.join(found, "query").join(members.select(F.col("point").alias("near"), "key", "vector"), "near").where("key != query_id")
    scored = near.select("query_id", F.col("key").alias(key), cosine(F.col("asked"), F.col("vector")).alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", key, "score")
