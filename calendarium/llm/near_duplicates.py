"""Join near-copies by the Jaccard similarity of their word shingles.

MinHash bands propose pairs.  Within a bucket of a band, pairs are compared a
few MinHash values at a time and dropped once the posterior probability that
they reach the threshold is under a tolerance; the rest are verified on their
shingle sets.  Copies with one shingle set are joined as one, and a bucket
hands on counts and one edge for each member, never its pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendarium.llm.frames import map_texts, stored
from calendarium.llm.textcodes import shingles, words

BANDS, BAND_ROWS = 20, 4
HASHES = BANDS * BAND_ROWS
STEPS = (16, 32, 48, HASHES)
PAGE = 256
_MULTIPLIERS = np.random.default_rng(3).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the matches a pair needs to stay.

    With a flat prior, m matches in n leave the probability
    P(Binomial(n + 1, threshold) <= m) that the similarity is at least the
    threshold.
    """
    needed = {}
    for n in STEPS:
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers as steps, all high bytes first: these are mostly zero and compress well."""
    return np.diff(numbers, prepend=np.uint32(0)).astype(">u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(">u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def fingerprints(width: int):
    """Measure for `map_texts`: set id, MinHash values and sorted 32-bit shingle numbers of each text.

    A text of fewer than `width` words has one shingle of them all; one
    without words has a null id.
    """

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        hashes, _, _, bounds = words(data, offsets)
        grams = shingles(np.concatenate([hashes, np.zeros(width, np.uint64)]), width)
        ids, signatures, sets = [], [], []
        for first, end in zip(bounds[:-1], bounds[1:]):
            if first == end:
                ids.append(None), signatures.append(b""), sets.append(b"")
                continue
            own = np.unique(grams[first : end - width + 1] if end - first >= width else shingles(hashes[first:end], end - first))
            ids.append(int(own.sum().view(np.int64)) ^ len(own))
            least = np.full(HASHES, 0xFFFFFFFF, np.uint64)
            for at in range(0, len(own), 2048):
                np.minimum(least, ((own[at : at + 2048, None] * _MULTIPLIERS) >> np.uint64(32)).min(axis=0), out=least)
            signatures.append(least.astype(np.uint32).tobytes())
            sets.append(packed(np.unique((own >> np.uint64(32)).astype(np.uint32))))
        return [ids, signatures, sets]

    return measure


def join_bucket(band: int, ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray, threshold: float, needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """(number of similar documents, group root) of each member of one block of a bucket.

    `sides` tells the two pages of a block apart: where there are two, only
    pairs across them are compared.  A pair that already met in an earlier
    band is left to it.
    """
    n = len(ids)
    links, root = np.zeros(n, np.int64), np.arange(n)
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    mark = np.zeros(int(numbers.max()) + 1, bool)
    two = sides.min() != sides.max()
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        if two:
            others = others[sides[others] != sides[i]]
        done, matches = 0, np.zeros(len(others), np.int64)
        for step in STEPS:
            matches += (signatures[others, done:step] == signatures[i, done:step]).sum(axis=1)
            stay = matches >= needed[step]
            others, matches, done = others[stay], matches[stay], step
        if not len(others):
            continue
        earlier = (signatures[others, : band * BAND_ROWS] == signatures[i, : band * BAND_ROWS]).reshape(len(others), band, BAND_ROWS)
        others = others[~earlier.all(axis=2).any(axis=1)]
        if not len(others):
            continue
        own = numbers[at[i] : at[i + 1]]
        mark[own] = True
        shared = np.array([np.count_nonzero(mark[numbers[at[j] : at[j + 1]]]) for j in others])
        mark[own] = False
        sizes = at[others + 1] - at[others]
        for j in others[shared >= threshold * (len(own) + sizes - shared)]:
            links[i] += copies[j]
            links[j] += copies[i]
            a, b = i, int(j)
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
    for i in range(n):
        root[i] = root[root[i]]
    return links, ids[root]


def components(edges: DataFrame) -> DataFrame:
    """Least id that each id of the edges (a, b) is connected with, as (id, component).

    Every round each id takes the least label around it and then its
    label's label, until none changes; labels are stored between rounds.
    """
    both = stored(edges.select(F.col("a").alias("id"), F.col("b").alias("near")).union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy("id").agg(F.least(F.col("id"), F.min("near")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "near"), "near").groupBy("id").agg(F.min("component").alias("seen"))
        better = labels.join(near, "id").select("id", F.col("component").alias("was"), F.least("component", "seen").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        new = stored(better.join(jump, "component", "left").select("id", "was", F.least("component", F.coalesce("next", "component")).alias("component")), "labels")
        if not new.where("component != was").limit(1).count():
            return new.select("id", "component")
        labels = new.select("id", "component")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """One row for each document: key, class_id, links, set_id, component and text_hash.

    Documents of one class are linked, directly or through others, by a
    similarity of at least `threshold`; class_id is the least key among them.
    `links` counts the other documents that are that similar to this one,
    copies included.  A text without words, null too, is a class of its own
    with no links (its set_id is null).  Where keys are null or repeat, classes
    may share a class_id; `component` always tells them apart.
    """
    fields = [T.StructField("set_id", T.LongType()), T.StructField("signature", T.BinaryType()), T.StructField("shingles", T.BinaryType())]
    texts = stored(map_texts(documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")), "text", fields, fingerprints(width), ["key", "text_hash"]), "fingerprints")
    known = texts.where("set_id is not null")
    sets = stored(known.groupBy("set_id").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("least_key"), F.min("signature").alias("signature")), "sets")
    band = F.sequence(F.lit(0), F.lit(BANDS - 1))
    part = lambda b: F.xxhash64(b, F.substring(F.col("signature"), b * 4 * BAND_ROWS + 1, F.lit(4 * BAND_ROWS)))
    rows = sets.select("set_id", "copies", F.posexplode(F.transform(band, part)).alias("band", "bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    pages = F.ceil(F.col("members") / PAGE)
    page = F.pmod(F.xxhash64("set_id"), pages)
    members = rows.join(shared, "bucket").select("set_id", "copies", "band", "bucket", page.alias("page"), F.explode(F.sequence(F.lit(0).cast("long"), pages - 1)).alias("other"))
    blocks = members.select("set_id", "copies", "band", F.xxhash64("bucket", F.least("page", "other"), F.greatest("page", "other")).alias("block"), "page")
    needed = least_matches(threshold, tolerance)

    def compare(block: pa.Table) -> pa.Table:
        ids = block["set_id"].to_numpy()
        signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(len(ids), HASHES)
        numbers = [unpacked(s) for s in block["shingles"].to_pylist()]
        links, roots = join_bucket(block["band"][0].as_py(), ids, signatures, numbers, block["copies"].to_numpy(), block["page"].to_numpy(), threshold, needed)
        some = links > 0
        return pa.table({"a": ids[some], "b": roots[some], "links": links[some]})

    contents = known.select("set_id", "signature", "shingles").join(members.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])
    found = stored(blocks.join(contents, "set_id").groupBy("block").applyInArrow(compare, "a long, b long, links long"), "links")
    grouped = components(found.select("a", "b")).withColumnRenamed("id", "set_id")
    links = found.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = sets.select("set_id", "copies", "least_key").join(grouped, "set_id", "left").join(links, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = classes.groupBy("component").agg(F.min("least_key").alias("class_id"))
    classes = classes.join(least, "component").select("set_id", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = texts.select("key", "set_id", "text_hash").join(classes, "set_id", "left")
    alone = F.col("set_id").isNull()
    return out.select(F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"), "set_id", "component", "text_hash")


def one_of_each(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep one document of each class, the one of the least key, with its own columns.

    Documents without words are no copies of anything: all of them stay.
    Keys may be null or repeat: texts decide what is a copy.
    """
    classes = near_duplicates(documents, text, key).where("set_id is not null")
    least = F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), "text_hash"))
    kept = classes.groupBy("component").agg(least.alias("kept")).select(F.struct("kept.key", "kept.text_hash").alias("place"))
    worded = F.coalesce(F.col(text).rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))
    rows = documents.select(
        F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")).alias("place"),
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        worded.alias("worded"),
    )
    chosen = rows.where("worded").dropDuplicates(["place"]).join(kept, "place", "left_semi")
    return chosen.select("row").union(rows.where("not worded").select("row")).select("row.*")
