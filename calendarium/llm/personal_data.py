"""Find personal data: exact formats first, then looser candidates judged by boosted trees.

Generators propose overlapping spans with high recall.  Those that meet an
exact format are kept as they are and teach the trees, from their shape and
their surroundings, what personal data looks like here, also rewritten the way
people write addresses and numbers loosely; looser candidates are added where
the trees are sure enough.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calendarium.llm.frames import bounded_sample

KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A number is only tried from its first digit: a start inside it would match no more.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms: written-out addresses, digit groups, long tokens of letters and digits.
_SPELT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}(?![A-Za-z0-9_+/-])")
_NAMED = re.compile(r"(?:token|secret|passw(?:or)?d|api[_-]?key|key)\W{1,6}$", re.IGNORECASE)
_CUES = re.compile(r"tel|phone|call|fax|mobile|mail|contact|card|token|secret|passw|key", re.IGNORECASE)


class Ground:
    """Stretches of a text that do not overlap, in order, to see quickly whether another touches one."""

    def __init__(self, spans: Iterable[tuple[int, int]] = ()) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end)
        return at > 0 and self.ends[at - 1] > start


def covered(spans: list[tuple[int, int, int]], wanted: list[tuple[int, int, int]]) -> list[bool]:
    """Whether one span alone covers each wanted one, all but its first character at least."""
    furthest = sorted((a, b) for _, a, b in spans)
    starts, ends = [a for a, _ in furthest], list(accumulate((b for _, b in furthest), max))
    return [(at := bisect_right(starts, start + 1)) > 0 and ends[at - 1] >= end for _, start, end in wanted]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of each exact format, without overlap within a kind."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
            after = domain.end()
        at = text.find("@", max(at + 1, after))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def candidates(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every looser candidate; they may overlap."""
    found = [(0, *m.span()) for m in _SPELT_EMAIL.finditer(text)] if "at" in text else []
    found += [(3, *m.span()) for m in _DIGITS.finditer(text)]
    return found + [(4, *m.span()) for m in _TOKEN.finditer(text) if not m[0].isalpha()]


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span, with no sign of which exact format it may meet."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 8]
    size = len(span)
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    groups = re.findall(r"[0-9]+", span)
    return [
        float(min(size, 200)), digits / size, letters / size, float(min(digits, 50)), float(min(len(groups), 20)),
        float(max(map(len, groups), default=0)), float(min(map(len, groups), default=0)), len(set(span)) / size,
        float(span.count("-")), float(span.count(" ")), float(span.count(".")), float("(" in span),
        sum(c.isupper() for c in span) / size, float(before[-1:].isalnum()), float(before[-1:] in "\"'="), float(before[-1:] == "+"),
        float(after[:1] in "\"'"), float(after[:1].isalnum()), float(bool(_CUES.search(before))),
    ]


def loosened(text: str, kind: int, start: int, end: int) -> list[tuple[str, int, int]]:
    """An exact address or phone number in looser forms, each as (text around it, start, end).

    An address is written out (`name (at) host (dot) com`); a phone number
    loses its plus sign, then its country code too.
    """
    span, forms = text[start:end], []
    if kind == 0:
        name, host = span.split("@", 1)
        at, dot = ((" (at) ", " (dot) "), ("(at)", "."), (" [at] ", " [dot] "), (" (at) ", "."))[len(span) % 4]
        forms = [name + at + host.replace(".", dot)]
    elif kind == 3:
        local = re.sub(r"^\+[0-9]+[ .-]*", "", span)
        forms = [span[1:]] + [local] * (sum(c.isdigit() for c in local) >= 7)
    before, after = text[max(0, start - 24) : start], text[end : end + 8]
    return [(before + form + after, len(before), len(before) + len(form)) for form in forms]


@dataclass(frozen=True)
class Trees:
    """Boosted trees of depth two over numeric features; `thresholds` is the least probability of each kind."""

    bias: float
    splits: np.ndarray
    values: np.ndarray
    thresholds: dict[int, float]

    def chance(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.bias)
        for (f0, t0, f1, t1, f2, t2), leaf in zip(self.splits, self.values):
            right = rows[:, int(f0)] > t0
            inner = np.where(right, rows[:, int(f2)] > t2, rows[:, int(f1)] > t1)
            total += leaf[right * 2 + inner]
        return 1 / (1 + np.exp(-total))


def _split(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Feature and threshold of the best gain for a Newton step."""
    best = (0.0, 0, np.inf)
    for f in range(rows.shape[1]):
        for t in np.unique(np.quantile(rows[:, f], np.linspace(0.05, 0.95, 16))) if len(rows) else ():
            left = rows[:, f] <= t
            gain = sum(gradient[s].sum() ** 2 / (weight[s].sum() + 1) for s in (left, ~left))
            if gain > best[0] + 1e-9:
                best = (gain, f, t)
    return best[1], best[2]


def boost(rows: np.ndarray, labels: np.ndarray, kinds: np.ndarray, rounds: int = 30, rate: float = 0.3, precision: float = 0.95) -> Trees:
    """Fit the trees on four fifths of the rows; the rest set each kind's threshold.

    A threshold is the least probability from which the kept rows are right
    at the wanted precision; a kind without such rows gets one above 1.
    """
    held = np.arange(len(rows)) % 5 == 4
    x, y = rows[~held], labels[~held]
    if not len(y) or y.min() == y.max():
        return Trees(-20.0, np.zeros((0, 6)), np.zeros((0, 4)), {})
    bias = float(np.log(y.mean() / (1 - y.mean())))
    total, splits, values = np.full(len(x), bias), [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        f0, t0 = _split(x, gradient, weight)
        right = x[:, f0] > t0
        (f1, t1), (f2, t2) = (_split(x[s], gradient[s], weight[s]) for s in (~right, right))
        leaf = right * 2 + np.where(right, x[:, f2] > t2, x[:, f1] > t1)
        value = rate * np.bincount(leaf, gradient, 4) / (np.bincount(leaf, weight, 4) + 1)
        total += value[leaf]
        splits.append((f0, t0, f1, t1, f2, t2))
        values.append(value)
    trees = Trees(bias, np.array(splits), np.array(values), {})
    chance, thresholds = trees.chance(rows[held]), {}
    for kind in range(len(KINDS)):
        own = kinds[held] == kind
        good = [t for t in np.linspace(0.5, 0.95, 10) if (chance[own] >= t).any() and labels[held][own & (chance >= t)].mean() >= precision]
        thresholds[kind] = float(min(good, default=2.0))
    return Trees(bias, trees.splits, trees.values, thresholds)


def train(documents: DataFrame, text: str = "text", key: str = "doc_id", most_texts: int = 20_000) -> Trees:
    """Fit the trees on the candidates of about `most_texts` texts.

    A candidate counts as personal data if an exact format covers its digits
    or if it is a token that follows its name (`token = ...`); so do the
    looser forms of exact addresses and phone numbers.  Other candidates count
    as none, but those that follow a word such as `phone` or `mail` may well
    be personal data and teach nothing.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels, kinds = [], [], []
            for value in batch.column(0).to_pylist():
                spans = exact_spans(value)
                loose = candidates(value)
                for (kind, start, end), inside in zip(loose, covered(spans, loose)):
                    before = value[max(0, start - 24) : start]
                    label = inside or (kind == 4 and bool(_NAMED.search(before)))
                    if label or kind == 4 or not _CUES.search(before):
                        rows.append(features(value, start, end))
                        kinds.append(kind)
                        labels.append(int(label))
                for kind, *span in spans:
                    for form in loosened(value, kind, *span):
                        rows.append(features(*form))
                        kinds.append(kind)
                        labels.append(1)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.int32()), pa.array(kinds, pa.int32())], names=["x", "y", "kind"])

    known = documents.where(F.col(text).isNotNull()).select(F.lit(1).alias("all"), F.col(key).alias("key"), F.col(text).alias("text"))
    got = bounded_sample(known, "all", "key", most_texts).select("text").mapInArrow(examples, "x array<double>, y int, kind int").toPandas()
    got["order"] = [tuple(x) for x in got["x"]]
    got = got.sort_values(["order", "y", "kind"])
    rows = np.array(got["order"].tolist(), float) if len(got) else np.zeros((0, 1))
    mixed = np.random.default_rng(2).permutation(len(got))
    return boost(rows[mixed], got["y"].to_numpy(float)[mixed], got["kind"].to_numpy()[mixed])


def find(text: str, trees: Trees) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(exact spans, all spans) of one text; added spans touch no other, the likeliest of overlapping ones stays."""
    exact = sorted(exact_spans(text))
    known = Ground((a, b) for _, a, b in exact)
    loose = [c for c in candidates(text) if not known.touches(c[1], c[2])]
    if not loose:
        return exact, exact
    chance = trees.chance(np.array([features(text, a, b) for _, a, b in loose]))
    likely = [i for i in np.argsort(-chance, kind="stable").tolist() if chance[i] >= trees.thresholds.get(loose[i][0], 2.0)]
    taken: list[tuple[int, int, int]] = []  # (start, end, kind), in order and without overlap
    for kind, start, end in (loose[i] for i in likely):
        at = bisect_left(taken, (end,))
        if at == 0 or taken[at - 1][1] <= start:
            insort(taken, (start, end, kind))
    return exact, sorted(exact + [(kind, start, end) for start, end, kind in taken])


def personal_spans(documents: DataFrame, trees: Trees, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `exact` and `spans`: lists of (kind, start, end) in characters, by kind in the order of `KINDS`, then start.

    `exact` holds the exact formats alone.  Null and empty texts have none.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c not in ("exact", "spans")]
    shared = documents.sparkSession.sparkContext.broadcast(trees)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [find(value.as_py() or "", shared.value) for value in batch.column(len(kept))]
            named = [pa.array([[(KINDS[k], a, b) for k, a, b in x[side]] for x in both], span) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + named, names=[*kept, "exact", "spans"])

    kind = "array<struct<kind:string,start:int,end:int>>"
    source = documents.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"))
    schema = source.select(*[F.col(f"`{c}`") for c in kept], F.lit(None).cast(kind).alias("exact"), F.lit(None).cast(kind).alias("spans")).schema
    return source.mapInArrow(run, schema)
