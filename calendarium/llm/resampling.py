"""Draw documents that look like a target text collection, by the weights of their word n-grams.

Words and pairs of words fall in hashed buckets.  A bucket's gain says how
much more common it is in the target than in the documents; a document's
weight is its mean gain.  Random noise with a Gumbel distribution, fixed by the document's key,
turns taking the highest scores into a weighted draw without repeats.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendarium.llm.frames import map_texts, numbered, stored
from calendarium.llm.interning import intern_spans
from calendarium.llm.textcodes import is_word_byte, text_blocks

BUCKETS = 10_000
NEW_COLUMNS = ("n_words", "n_features", "weight", "score", "rank")


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(the words with A-Z in lower case, each followed by a space, and spare bytes; word starts; sizes; n + 1 word offsets by text)."""
    inside = is_word_byte()[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[offsets < len(data)]
    begins[cuts] |= inside[cuts]
    number = np.cumsum(begins)
    at = np.flatnonzero(inside)
    letters = data[at]
    letters = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
    places = np.arange(len(at)) + number[at] - 1
    n_words = int(number[-1]) if len(number) else 0
    out = np.full(len(at) + n_words + 8, 32, np.uint8)
    out[places] = letters
    starts = places[begins[at]]
    sizes = np.diff(np.append(starts, len(at) + n_words)) - 1
    bounds = np.concatenate([[0], number])[offsets]
    return out, starts, sizes, bounds


def feature_slots(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Intern a block's words and pairs of words.

    Returns (the slot of each occurrence, its text, each slot's bucket, each
    slot's number of occurrences).
    """
    plain, starts, sizes, bounds = plain_words(data, offsets)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    paired = np.flatnonzero(text[1:] == text[:-1])
    all_starts = np.concatenate([starts, starts[paired]])
    all_sizes = np.concatenate([sizes, sizes[paired] + 1 + sizes[paired + 1]])
    slots, table = intern_spans(plain, all_starts, all_sizes)
    used, whole = np.flatnonzero(table >= 0), plain.tobytes()
    first = table[used]
    bucket = np.zeros(len(table), np.int64)
    bucket[used] = [zlib.crc32(whole[a : a + n]) % buckets for a, n in zip(all_starts[first].tolist(), all_sizes[first].tolist())]
    return slots, np.concatenate([text, text[paired]]), bucket, np.bincount(slots, minlength=len(table))


def bucket_counts(rows: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket.  Each task sums its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                _, _, bucket, counts = feature_slots(data, offsets, buckets)
                np.add.at(total, bucket[counts > 0], counts[counts > 0])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "count"])

    found = rows.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():
        total[row["bucket"]] = row["count"]
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, each bucket having one more."""
    here, there = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * here / ((s + 1) * there))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    keep: list[str] | None = None,
    percent: int = 25,
    least_words: int = 20,
    buckets: int = BUCKETS,
    seed: int = 7,
) -> DataFrame:
    """Weigh every document by its likeness to the texts of `target` and draw `percent` of them.

    New columns: n_words, n_features (words and pairs of words), weight,
    score, and rank, the place among the drawn documents from 1 on, null for
    those not drawn.  Only documents of at least `least_words` words can be
    drawn; ties in score go to the smaller key.  Null texts have no words and
    weight 0.  `keep` names the input columns to return beside the key; they
    are sorted with the scores, so leave the texts out and join them by key.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, text, buckets))

    def weigh(data: np.ndarray, offsets: np.ndarray) -> list:
        slots, texts, bucket, _ = feature_slots(data, offsets, buckets)
        n = len(offsets) - 1
        total, size = np.zeros(n, np.int64), np.bincount(texts, minlength=n)
        np.add.at(total, texts, gains[bucket][slots])
        return [(size + 1) // 2, size, total // np.maximum(size, 1)]

    kept = [c for c in ([key] if keep is None else dict.fromkeys([key, *keep])) if c not in NEW_COLUMNS]
    marked = documents.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text"))
    weighed = map_texts(marked, "_text", [T.StructField(name, T.LongType()) for name in NEW_COLUMNS[:3]], weigh, [*kept, "_key"])
    scored = stored(weighed.select("*", (F.col("weight") + noise(F.col("_key"), seed)).alias("score"), (F.col("n_words") >= least_words).alias("_open")), "scores")
    drawn = scored.where("_open").count() * percent // 100
    placed = numbered(scored, ["_open"], [F.col("score").desc(), F.col("_key").asc_nulls_first()], "_place")
    rank = F.when(F.col("_open") & (F.col("_place") < drawn), F.col("_place") + 1)
    return placed.select(*[F.col(f"`{c}`") for c in kept], *NEW_COLUMNS[:4], rank.alias("rank"))
