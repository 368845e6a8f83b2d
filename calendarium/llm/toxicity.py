"""Toxicity scores from a small convolutional network over hashed word embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendarium.llm.frames import bounded_sample, map_texts
from calendarium.llm.textcodes import words

WIDTHS = (1, 2, 3)
BUCKETS = 1 << 20
STEM_BYTES = 6
_PAD = max(WIDTHS)


@dataclass(frozen=True)
class ToxicityModel:
    """Filters already multiplied into the embeddings, so scoring only adds table rows.

    `word_rows` and `stem_rows` map a hash bucket to a table row, 0 for those
    never seen in training.  `thresholds` holds a flagging threshold for each
    language, under None the one for all others.
    """

    word_rows: np.ndarray
    stem_rows: np.ndarray
    word_table: np.ndarray
    stem_table: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float
    thresholds: dict[str | None, float]


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each word, bucket of its first bytes, n + 1 word offsets by text)."""
    whole, _, _, bounds = words(data, offsets)
    stems = words(data, offsets, STEM_BYTES)[0]
    low = np.uint64(BUCKETS - 1)
    return (whole & low).astype(np.int32), (stems & low).astype(np.int32), bounds


class _Network:
    """Embedding sum of word and stem, filters of several widths, max pooling, one logistic output."""

    def __init__(self, word_count: int, stem_count: int, dim: int, filters: int, seed: int):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.params = [normal(word_count, dim, scale=0.1), normal(stem_count, dim, scale=0.1)]
        self.params += [normal(w, dim, filters, scale=0.5 / w) for w in WIDTHS]
        self.params += [np.zeros((len(WIDTHS), filters), np.float32), normal(len(WIDTHS), filters, scale=0.3), np.zeros(1, np.float32)]
        self.params[0][0] = self.params[1][0] = 0
        self.squares = [np.full_like(p, 1e-3) for p in self.params]

    def forward(self, word: np.ndarray, stem: np.ndarray) -> tuple[float, np.ndarray, list[np.ndarray], np.ndarray]:
        x = self.params[0][word] + self.params[1][stem]
        n, tops, places = len(word) - _PAD, [], []
        for k, width in enumerate(WIDTHS):
            response = sum(x[j : j + max(n, 1)] @ self.params[2 + k][j] for j in range(width))
            places.append(response.argmax(axis=0))
            tops.append(response[places[-1], np.arange(response.shape[1])])
        pooled = np.maximum(np.stack(tops) + self.params[-3], 0)
        return float((pooled * self.params[-2]).sum() + self.params[-1][0]), pooled, places, x

    def learn(self, word: np.ndarray, stem: np.ndarray, label: int, rate: float) -> None:
        score, pooled, places, x = self.forward(word, stem)
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
        if abs(error) < 1e-3:
            return
        back = error * self.params[-2] * (pooled > 0)
        self._step(-2, slice(None), error * pooled, rate)
        self._step(-1, slice(None), np.float32(error), rate)
        self._step(-3, slice(None), back, rate)
        for k, width in enumerate(WIDTHS):
            for j in range(width):
                at = places[k] + j
                rows = back[k][:, None] * self.params[2 + k][j].T
                self._step(2 + k, j, x[at].T * back[k], rate)
                for table, ids in ((0, word[at]), (1, stem[at])):
                    used = ids > 0
                    self._step(table, ids[used], rows[used], rate)

    def _step(self, param: int, at, gradient, rate: float) -> None:
        np.add.at(self.squares[param], at, gradient * gradient)
        np.subtract.at(self.params[param], at, rate * gradient / np.sqrt(self.squares[param][at]))


def train(
    texts: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    lang: str = "lang",
    key: str = "doc_id",
    per_class: int = 4000,
    epochs: int = 6,
    dim: int = 8,
    filters: int = 8,
    seed: int = 7,
) -> ToxicityModel:
    """Fit the network on about `per_class` whole texts of either label (0 and 1).

    A quarter of the sample is kept from training and sets each language's
    threshold.  Scores are moved to the share of toxic keys in `labels`, so
    they read as probabilities there.  Without texts of both labels every text
    scores the share of label 1, or 0 if there are no labels.  Of several
    labels of a key the largest counts, and one text stands for a repeated key.

    The sample is drawn from the labels, so only its own texts are moved: it
    is broadcast, being bounded by `per_class`.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label"))
    count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = count.get(1, 0) / max(1, sum(count.values()))
    fields = [T.StructField("words", T.BinaryType()), T.StructField("stems", T.BinaryType())]
    chosen = F.broadcast(bounded_sample(known, "label", "key", per_class))
    found = texts.select(F.col(key).alias("key"), F.struct(F.col(lang).alias("lang"), F.col(text).alias("text")).alias("row")).join(chosen, "key")
    each = found.groupBy("key", "label").agg(F.min("row").alias("row")).select("key", "label", "row.*")
    sample = map_texts(each, "text", fields, _as_bytes, ["key", "label", "lang"])
    got = sample.toPandas().sort_values(["key", "label"], kind="stable", ignore_index=True)
    marks = got["label"].to_numpy(int)
    held = np.arange(len(got)) % 4 == 3

    def compact(column: str) -> tuple[np.ndarray, list[np.ndarray]]:
        texts = [np.frombuffer(ids, np.int32) for ids in got[column]]
        seen = np.zeros(BUCKETS, np.int32)
        for i in np.flatnonzero(~held):
            seen[np.unique(texts[i])] += 1
        found = np.flatnonzero(seen >= 2)
        rows_of = np.zeros(BUCKETS, np.int32)
        rows_of[found] = np.arange(1, len(found) + 1)
        tail = np.zeros(_PAD, np.int32)
        return rows_of, [np.concatenate([rows_of[ids], tail]) for ids in texts]

    (word_rows, word_ids), (stem_rows, stem_ids) = compact("words"), compact("stems")
    net = _Network(int(word_rows.max()) + 1, int(stem_rows.max()) + 1, dim, filters, seed)
    thresholds: dict[str | None, float] = {None: 0.5}
    if 0 < share < 1 and 0 < marks.sum() < len(marks):
        order = np.random.default_rng(seed)
        for epoch in range(epochs):
            for i in order.permutation(np.flatnonzero(~held)):
                net.learn(word_ids[i], stem_ids[i], marks[i], 0.1 / (1 + epoch))
        shift = np.log(share / (1 - share)) - np.log(marks.mean() / (1 - marks.mean()))
        scores = np.array([net.forward(word_ids[i], stem_ids[i])[0] for i in np.flatnonzero(held)]) + shift
        weight = np.where(marks[held] == 1, share / marks.mean(), (1 - share) / (1 - marks.mean()))
        thresholds = _thresholds(1 / (1 + np.exp(-np.clip(scores, -30, 30))), marks[held], weight, got["lang"][held].to_numpy(object))
        bias = float(net.params[-1][0] + shift)
    else:
        net.params[-2][:] = 0
        bias = float(np.log(share / (1 - share))) if 0 < share < 1 else 40.0 * (2 * share - 1)
    spread = lambda table: np.concatenate([table @ net.params[2 + k][j] for k, w in enumerate(WIDTHS) for j in range(w)], axis=1).astype(np.float32)
    return ToxicityModel(word_rows, stem_rows, spread(net.params[0]), spread(net.params[1]), net.params[-3], net.params[-2], bias, thresholds)


def _as_bytes(data: np.ndarray, offsets: np.ndarray) -> list:
    """Each text's buckets as 32-bit numbers in one value: far smaller on the driver than lists."""
    whole, stems, bounds = word_buckets(data, offsets)
    return [[x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])] for x in (whole, stems)]


def _thresholds(scores: np.ndarray, labels: np.ndarray, weight: np.ndarray, langs: np.ndarray) -> dict[str | None, float]:
    """For each language the threshold of the best F1 on held-out rows; few rows lean on the common one."""

    def best(own: np.ndarray, start: float) -> float:
        options = np.linspace(0.05, 0.95, 19)
        if labels[own].sum() < 10:
            return start
        f1 = [2 * (weight * labels * own * (scores >= t)).sum() / ((weight * own * (scores >= t)).sum() + (weight * labels * own).sum()) for t in options]
        top = np.flatnonzero(np.isclose(f1, max(f1)))
        return float(options[top[len(top) // 2]])

    common = best(np.ones(len(labels), bool), 0.5)
    return {None: common} | {name: best(langs == name, common) for name in sorted({x for x in langs if x is not None})}


def text_scores(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text of a block."""
    whole, stems, bounds = word_buckets(data, offsets)
    n = len(offsets) - 1
    starts = bounds[:-1] + _PAD * np.arange(n)
    sums = np.zeros((len(whole) + _PAD * (n + 1), model.word_table.shape[1]), np.float32)
    at = np.arange(len(whole)) + _PAD * np.repeat(np.arange(n), np.diff(bounds))
    sums[at] = model.word_table[model.word_rows[whole]] + model.stem_table[model.stem_rows[stems]]
    empty = bounds[:-1] == bounds[1:]
    outside = np.ones(len(sums) - _PAD, bool)
    outside[at] = False
    outside[starts[empty]] = False
    filters, column, total = model.output.shape[1], 0, np.full(n, model.bias)
    for k, width in enumerate(WIDTHS):
        response = np.zeros((len(outside), filters), np.float32)
        for j in range(width):
            response += sums[j : j + len(outside), column : column + filters]
            column += filters
        response[outside] = -np.inf
        pooled = np.maximum(np.maximum.reduceat(response, starts) + model.filter_bias[k], 0)
        total += pooled @ model.output[k]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(rows: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add score: the probability that a text is toxic, read off its whole text alone.

    Null and empty texts get the score of a text without words.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return map_texts(rows, text, [T.StructField("score", T.DoubleType())], lambda data, offsets: [text_scores(shared.value, data, offsets)], keep)


def flag(scored: DataFrame, model: ToxicityModel, lang: str = "lang") -> DataFrame:
    """Add flagged: whether the score reaches its language's threshold (unknown languages: the common one)."""
    limit = F.lit(model.thresholds[None])
    for name, value in model.thresholds.items():
        if name is not None:
            limit = F.when(F.col(lang) == name, value).otherwise(limit)
    return scored.withColumn("flagged", F.col("score") >= limit)
