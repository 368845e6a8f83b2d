"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendarium.llm.frames import bounded_sample, map_texts
from calendarium.llm.textcodes import characters, letter_table, mixed, text_blocks

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """log_chance[i, b] is the log-probability of n-gram bucket b in languages[i]."""

    languages: list[str]
    log_prior: np.ndarray
    log_chance: np.ndarray
    orders: tuple[int, ...]


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of each text, every run of other characters cut to one space."""
    points, bounds = characters(data, offsets)
    points = letter_table()[points]
    keep = points != 32
    keep[1:] |= keep[:-1].copy()
    keep[np.minimum(bounds[:-1], max(0, len(points) - 1))[bounds[:-1] < bounds[1:]]] = True
    return points[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def gram_buckets(points: np.ndarray, order: int, buckets: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each character with enough after it."""
    n = max(0, len(points) - order + 1)
    code = np.full(n, order, np.uint64)
    for k in range(order):
        code = code * np.uint64(0x110001) + points[k : k + n]
    return (mixed(code) & np.uint64(buckets - 1)).astype(np.int64)


def train(
    rows: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    per_language: int = 3000,
    buckets: int = 1 << 16,
    orders: tuple[int, ...] = (1, 2, 3),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Learn from about `per_language` rows of each language (rows without a label are left out).

    N-grams are counted in Spark, one task a language; the driver gets one
    count vector for each.  An empty table gives a model without languages.
    """
    known = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sample = bounded_sample(known, label, key, per_language).select(F.col(label).alias("lang"), F.col(text).alias("text"))

    def count(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in groups:
            names = np.array(batch.column(0).to_pylist(), object)
            for first, end, data, offsets in text_blocks(batch.column(1)):
                points, bounds = letters(data, offsets)
                for order in orders:
                    found = gram_buckets(points, order, buckets)
                    for name in set(names[first:end]):
                        own = np.repeat(names[first:end] == name, np.diff(bounds))[: len(found)]
                        totals.setdefault(name, np.zeros(buckets, np.int64))
                        totals[name] += np.bincount(found[own], minlength=buckets)
        for name, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [total]})

    counts = {r["lang"]: np.array(r["counts"], float) for r in sample.repartition("lang").mapInArrow(count, "lang string, counts array<long>").collect()}
    names = sorted(counts)
    if not names:
        return LanguageModel([], np.zeros(0), np.zeros((0, buckets), np.float32), orders)
    table = np.stack([counts[n] for n in names]) + smoothing
    chance = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(names, np.full(len(names), -np.log(len(names))), chance, orders)


def log_likelihoods(model: LanguageModel, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Texts x languages: each text's sparse n-gram counts times the log-probability matrix."""
    out = np.tile(model.log_prior, (len(bounds) - 1, 1))
    for order in model.orders:
        found = gram_buckets(points, order, model.log_chance.shape[1])
        first = np.minimum(bounds[:-1], len(found))
        last = np.maximum(first, np.minimum(bounds[1:] - order + 1, len(found)))
        for k, chances in enumerate(model.log_chance):
            total = np.zeros(len(found) + 1)
            np.cumsum(chances[found], dtype=np.float64, out=total[1:])
            out[:, k] += total[last] - total[first]
    return out


def identify(rows: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score (the posterior of that language, equal priors).

    A text that is null or has no letter gets `und` with score 0, as does
    every text if the model knows no language.  Ties go to the language that
    sorts first.  Only the text decides.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        known = shared.value
        points, bounds = letters(data, offsets)
        lettered = np.diff(np.concatenate([[0], np.cumsum(points != 32)])[bounds]) > 0
        if not known.languages:
            return [[UNDETERMINED] * len(lettered), np.zeros(len(lettered))]
        logs = log_likelihoods(known, points, bounds)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        names = np.array([*known.languages, UNDETERMINED], object)
        return [names[np.where(lettered, logs.argmax(axis=1), -1)], np.where(lettered, 1 / odds.sum(axis=1), 0.0)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(rows, text, fields, measure, keep)
