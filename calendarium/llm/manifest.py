"""A Merkle manifest of a table: digests that prove which rows a data set held.

Rows are leaves of one tree for each value of a column; every eight
neighbouring nodes are digested into one above them until one is left, and the
trees' roots form a last tree in the same way.  A tree's nodes are kept as a log in the
order in which they are completed: a node follows the nodes below it.  Where a
node stands in that log follows from the number of leaves alone, so the
siblings that prove a row are read by position, without links between nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calendarium.llm.frames import numbered, stored

FAN = 8
# Trees are built, stored and read in aligned parts of so many levels.
PART_LEVELS = 3
PART = FAN**PART_LEVELS
# The number of the tree over the roots of the others.
TOP = -1

NODES = "tree long, leaves long, position long, level int, index long, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as text behind its length in bytes, or `-` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: int) -> int:
    """Levels above the leaves up to a single node."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def position(level: int, index: int, leaves: int) -> int:
    """Place of a node in its tree's log, from 0.

    Before it stand the nodes below it and all nodes that were complete
    before its first leaf.
    """
    first = index * FAN**level
    end = min(first + FAN**level, leaves)
    upto = sum(-(-end // FAN**k) for k in range(level + 1))
    k = level + 1
    while first >= FAN**k:
        upto, k = upto + first // FAN**k, k + 1
    return upto - 1


def siblings(level: int, index: int, leaves: int) -> tuple[range, range]:
    """Indexes of the nodes digested with a node: those before it and those after it."""
    first = index - index % FAN
    return range(first, index), range(index + 1, min(first + FAN, -(-leaves // FAN**level)))


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """Nodes over neighbouring leaves, `levels` levels high, in the order in which they are completed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < FAN and number < len(leaves):
                break
            node = digest("".join(waiting[level]))
            log.append(node)
            waiting[level] = []
            waiting[level + 1].append(node)
    return log


def fold(leaf: str, proof: Sequence[tuple[str, str]]) -> str:
    """The root that a leaf leads to, given the digests before and after it on each level."""
    for before, after in proof:
        leaf = digest(before + leaf + after)
    return leaf


@dataclass(frozen=True)
class Manifest:
    """The stored tables of a manifest.

    leaves: each row's kept columns with tree, place, leaves (of its tree) and leaf;
    parts: the log of each aligned part of a tree, as the bytes of its digests;
    nodes: all nodes from the parts' tops on, those of the last tree included;
    trees: the value, number, leaves and subroot of each tree;
    root: the digest of the whole, None for an empty table.
    """

    leaves: DataFrame
    parts: DataFrame
    nodes: DataFrame
    trees: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, columns: Sequence[str], by: str, order: str, keep: Sequence[str] | None = None) -> Manifest:
    """Digest the given columns of every row into one tree for each value of `by`, and those into one root.

    Leaves ascend by `order`, rows that tie there by their digest.  Trees ascend by their value, null first.
    No task holds more than a part of `PART` leaves; the list of trees, one
    short row each, is ordered by one task.  `keep` names the columns that the
    table of leaves keeps, `order` alone by default.
    """
    kept = [order] if keep is None else list(keep)
    digests = rows.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{by}`").alias("_by"), F.col(f"`{order}`").alias("_order"), row_digest([F.col(f"`{c}`") for c in columns]).alias("leaf"))
    placed = numbered(digests, ["_by"], [F.col("_order").asc_nulls_first(), F.col("leaf")], "place")
    values = stored(placed.groupBy("_by").agg(F.count(F.lit(1)).alias("leaves")).withColumn("tree", F.row_number().over(Window.orderBy(F.col("_by").asc_nulls_first())).cast("long") - 1), "manifest-trees")
    named = values.withColumnRenamed("_by", "_value")
    leaves = placed.join(named, F.col("_by").eqNullSafe(F.col("_value"))).select(*[F.col(f"`{c}`") for c in kept], "tree", "place", "leaves", "leaf")
    parts = stored(leaves.select("tree", "leaves", "place", "leaf").groupBy("tree", F.floor(F.col("place") / PART)).applyInArrow(_part, f"{NODES}, log binary"), "manifest-parts")
    most = values.agg(F.max("leaves"), F.count(F.lit(1))).first()
    nodes = _grow(parts.drop("log"), PART_LEVELS, most[0] or 0)
    roots = nodes.where(F.col("leaves") <= F.pow(F.lit(float(FAN)), F.col("level")))
    above = sum(F.floor(F.col("tree") / FAN**k) for k in range(21))
    ends = roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(most[1]).cast("long").alias("leaves"), above.cast("long").alias("position"), F.lit(0).alias("level"), F.col("tree").alias("index"), "digest")
    last = stored(_grow(stored(ends, "manifest-roots"), 0, most[1]), "manifest-top")
    root = last.where(F.col("leaves") <= F.pow(F.lit(float(FAN)), F.col("level"))).first()
    trees = values.join(roots.select("tree", F.col("digest").alias("subroot")), "tree").withColumnRenamed("_by", by)
    return Manifest(leaves, parts, nodes.unionByName(last), trees, root["digest"] if root else None)


def _part(table: pa.Table) -> pa.Table:
    """The log of one part of a tree with the node that ends it."""
    table = table.sort_by("place")
    tree, leaves, first = (table[c][0].as_py() for c in ("tree", "leaves", "place"))
    level, index = min(PART_LEVELS, height(leaves)), first // PART
    log = append_log(table["leaf"].to_pylist(), level)
    row = {"tree": tree, "leaves": leaves, "position": position(level, index, leaves), "level": level, "index": index, "digest": log[-1], "log": bytes.fromhex("".join(log))}
    return pa.Table.from_pylist([row], schema=pa.schema([*_NODE_FIELDS, ("log", pa.binary())]))


_NODE_FIELDS = [("tree", pa.int64()), ("leaves", pa.int64()), ("position", pa.int64()), ("level", pa.int32()), ("index", pa.int64()), ("digest", pa.string())]


def _grow(nodes: DataFrame, base: int, most_leaves: int) -> DataFrame:
    """The given nodes, which are all of level `base` or roots below it, and all nodes above them."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        tree, leaves, level, first = (table[c][0].as_py() for c in ("tree", "leaves", "level", "index"))
        up, count = min(PART_LEVELS, height(leaves) - level), table.num_rows
        log, out = append_log(table["digest"].to_pylist(), up), []
        for k in range(1, up + 1):
            for i in range(-(-count // FAN**k)):
                index = first // FAN**k + i
                out.append({"tree": tree, "leaves": leaves, "position": position(level + k, index, leaves), "level": level + k, "index": index, "digest": log[position(k, i, count)]})
        return pa.Table.from_pylist(out, schema=pa.schema(_NODE_FIELDS))

    found, current = nodes, nodes
    while most_leaves > FAN**base:
        lower = current.where((F.col("level") == base) & (F.col("leaves") > FAN**base))
        current = stored(lower.groupBy("tree", F.floor(F.col("index") / PART)).applyInArrow(build, NODES), "manifest-nodes")
        found = found.unionByName(current)
        base += PART_LEVELS
    return found


def _paths(spots: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each (tree, index) of the spots, `path`: its siblings' digests on every level up to the root.

    Siblings are looked up by their positions in the log.
    """

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for spot in batch.to_pylist():
                tree, leaves, level, index = (spot[c] for c in ("tree", "leaves", "level", "index"))
                out.append((tree, index, -1, -1))
                at, step = index, 0
                for k in range(level, height(leaves)):
                    for side in siblings(k, at, leaves):
                        for i in side:
                            out.append((tree, index, step, position(k, i, leaves)))
                            step += 1
                    at //= FAN
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 4, names=["tree", "index", "step", "position"])

    asked = spots.select("tree", "leaves", "level", "index").mapInArrow(wanted, "tree long, index long, step long, position long")
    met = asked.join(nodes.select("tree", "position", "digest"), ["tree", "position"], "left")
    steps = F.array_sort(F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("step", "digest"))))
    return met.groupBy("tree", "index").agg(F.transform(steps, lambda s: s["digest"]).alias("path"))


def prove(manifest: Manifest, claims: DataFrame, keep: Sequence[str], claim: str = "leaf", full: bool = False) -> DataFrame:
    """Check claimed digests of rows against the manifest.

    `claims` has tree, place and leaves as the manifest's leaves have them, the claimed
    digest, and the columns to `keep`.  Adds proof_sha256, the digest of all siblings on the way
    to the root, and folded_root, what the claimed digest leads to with them:
    the manifest's root if the claim is true.  With `full` the proof itself is
    added too, as pairs (before, after) for `fold`.
    """
    count = manifest.trees.count()
    tops = manifest.trees.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("leaves"), F.lit(0).alias("level"), F.col("tree").alias("index"))
    last = _paths(tops, manifest.nodes).select(F.col("index").alias("tree"), F.col("path").alias("last_path"))
    parts = manifest.parts.select("tree", "leaves", "index", "log").join(_paths(manifest.parts, manifest.nodes), ["tree", "index"]).join(last, "tree")
    kept = [F.col(f"`{c}`") for c in keep]
    rows = claims.select("tree", F.floor(F.col("place") / PART).alias("index"), (F.col("place") % PART).cast("int").alias("_within"), F.col(f"`{claim}`").alias("_claim"), F.struct(*kept).alias("_row"))
    fields = "_row struct<{}>, proof_sha256 string, folded_root string{}".format(
        ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in claims.select(*kept).schema.fields), ", proof array<struct<before:string,after:string>>" if full else ""
    )

    def check(asked: pa.Table, known: pa.Table) -> pa.Table:
        proofs, folded, texts = [], [], []
        if asked.num_rows:
            ways = _ways(known.to_pylist()[0], count)
            for within, claimed in zip(asked["_within"].to_pylist(), asked["_claim"].to_pylist()):
                way = ways[within]
                texts.append([{"before": a, "after": b} for a, b in way] if full else None)
                proofs.append(digest("".join([a + b for a, b in way])))
                folded.append(fold(claimed, way))
        columns = {"_row": asked["_row"], "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())}
        if full:
            columns["proof"] = pa.array(texts, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        return pa.table(columns)

    checked = rows.groupBy("tree", "index").cogroup(parts.groupBy("tree", "index")).applyInArrow(check, fields)
    return checked.select("_row.*", *checked.columns[1:])


def _ways(part: dict, trees: int) -> list[list[tuple[str, str]]]:
    """The digests before and after each leaf of a part, level by level up to the last root."""
    log, leaves, index = part["log"].hex(), part["leaves"], part["index"]
    count, up = min(PART, leaves - index * PART), min(PART_LEVELS, height(leaves))
    way: list[tuple[str, str]] = []
    for path, first, last, at, size in ((part["path"], up, height(leaves), index, leaves), (part["last_path"], 0, height(trees), part["tree"], trees)):
        digests = iter(path)
        for level in range(first, last):
            before, after = siblings(level, at, size)
            way.append(("".join([next(digests) for _ in before]), "".join([next(digests) for _ in after])))
            at //= FAN
    ways = [way]
    for level in reversed(range(up)):
        nodes = [log[64 * p : 64 * p + 64] for p in (position(level, i, count) for i in range(-(-count // FAN**level)))]
        sides = [siblings(level, i, count) for i in range(len(nodes))]
        ways = [[("".join(nodes[a.start : a.stop]), "".join(nodes[b.start : b.stop])), *ways[i // FAN]] for i, (a, b) in enumerate(sides)]
    return ways
