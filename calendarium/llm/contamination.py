"""Find benchmark passages in training documents with suffix arrays over shards of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendarium.llm.frames import map_texts, stored
from calendarium.llm.textcodes import words


@dataclass(frozen=True)
class TestSuffixes:
    """A block of benchmark items: each suffix that starts a window, as word numbers.

    `windows` has one row a suffix: its first words, numbered from 1 in the
    order of `vocabulary`, then zeros if the item is shorter than a window;
    `owners` numbers the item of each suffix in `names` and `texts`.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    names: list[str]
    texts: list[np.ndarray]


def test_suffixes(items: list[tuple[str, np.ndarray]], window: int) -> TestSuffixes:
    vocabulary = np.unique(np.concatenate([w for _, w in items]))
    rows, lengths, texts = [], [], []
    for _, item in items:
        length = min(window, len(item))
        numbers = np.searchsorted(vocabulary, item).astype(np.int32) + 1
        own = np.zeros((len(item) - length + 1, window), np.int32)
        own[:, :length] = np.lib.stride_tricks.sliding_window_view(numbers, length)
        rows.append(own)
        lengths.append(np.full(len(own), length))
        texts.append(numbers)
    owners = np.repeat(np.arange(len(items)), [len(own) for own in rows])
    return TestSuffixes(vocabulary, np.concatenate(rows), np.concatenate(lengths), owners, [name for name, _ in items], texts)


def item_blocks(items: DataFrame, item_id: str, text: str, window: int, most_words: int) -> Iterator[TestSuffixes]:
    """The benchmark's suffixes in blocks of whole items of about `most_words` words each.

    The driver holds one block at a time.  Items without words have no
    suffixes; an item without an id is named by the empty string.
    """

    def hashes(data: np.ndarray, offsets: np.ndarray) -> list:
        found, _, _, bounds = words(data, offsets)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))]

    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    block, size = [], 0
    for row in map_texts(named, "text", [T.StructField("words", T.ArrayType(T.LongType()))], hashes, ["item"]).toLocalIterator():
        if row["words"]:
            block.append((row["item"], np.array(row["words"], np.int64).view(np.uint64)))
            size += len(row["words"])
        if size >= most_words:
            yield test_suffixes(block, window)
            block, size = [], 0
    if block:
        yield test_suffixes(block, window)


def suffix_array(sequence: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of `sequence` in the order of their first `depth` numbers, by prefix doubling.

    Also returns each place's rank by its first 1, 2, 4, ... numbers.
    """
    rank, step = sequence.astype(np.int64), 1
    ranks = [rank]
    order = np.argsort(rank, kind="stable")
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        pair = rank * (int(rank.max()) + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[1], 1 + np.cumsum(np.diff(pair[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        ranks.append(rank)
        step *= 2
    return order, ranks


def common_lengths(ranks: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many numbers are alike from two places on, from the ranks of a suffix array."""
    length = np.zeros(len(first), np.int64)
    for level in reversed(range(len(ranks))):
        length += (ranks[level][first + length] == ranks[level][second + length]) << level
    return length


def laid_out(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of stretches laid end to end, with one spare place after each; which of them are not spare."""
    ahead = np.cumsum(sizes + 1) - (sizes + 1)
    places = np.arange((sizes + 1).sum()) - np.repeat(ahead - starts, sizes + 1)
    inside = np.ones(len(places), bool)
    inside[ahead + sizes] = False
    return places, inside


def search(sequence: np.ndarray, order: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """First and end place in `order` of the suffixes that begin with each test window."""
    padded = np.concatenate([sequence, np.zeros(tests.windows.shape[1], sequence.dtype)])
    used = np.arange(tests.windows.shape[1]) < tests.lengths[:, None]
    bounds = []
    for upper in (False, True):
        low, high = np.zeros(len(tests.lengths), np.int64), np.full(len(tests.lengths), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = padded[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(used.shape[1])]
            sign = np.sign(found - tests.windows) * used
            first = sign[np.arange(len(sign)), (sign != 0).argmax(axis=1)]
            below = open_ & ((first <= 0) if upper else (first < 0))
            low = np.where(below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        bounds.append(low)
    return bounds[0], bounds[1]


def matches(hashes: np.ndarray, bounds: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, test row, first word, end word) of every place where a test window stands in a shard of texts.

    Only stretches of benchmark words at least as long as the shortest
    window can hold one, so only their suffixes are sorted.
    """
    at = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    known = np.zeros(len(hashes) + 1, bool)
    known[:-1] = tests.vocabulary[at] == hashes
    cut = np.zeros(len(hashes) + 1, bool)
    cut[bounds] = True
    before = np.concatenate([[False], known[:-1]])
    starts, ends = np.flatnonzero(known & (~before | cut)), np.flatnonzero(before & (~known | cut))
    long = ends - starts >= tests.lengths.min()
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    places, inside = laid_out(starts, sizes)
    sequence = np.zeros(len(places), np.int32)
    sequence[inside] = at[places[inside]] + 1
    order, _ = suffix_array(sequence, tests.windows.shape[1])
    low, high = search(sequence, order, tests)
    rows = np.flatnonzero(high > low)
    if not len(rows):
        return (np.zeros(0, np.int64),) * 4
    # A window that an item repeats finds the same places: once is enough.
    _, once = np.unique(np.array([low[rows], tests.owners[rows]]), axis=1, return_index=True)
    rows = rows[once]
    count = high[rows] - low[rows]
    row = np.repeat(rows, count)
    first = places[order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low[rows], count)]]
    return np.searchsorted(bounds, first, side="right") - 1, row, first, first + tests.lengths[row]


def longest_matches(hashes: np.ndarray, found: tuple[np.ndarray, ...], tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, first word, end word) of the longest stretch that a text shares with each item found in it.

    `found` is the result of `matches`.  Items and the stretches that their
    windows cover are sorted into one suffix array, where the item suffix
    that shares most with a place is the nearest before or after it.  Of
    equally long stretches the first counts.
    """
    text, row, first, end = found
    if not len(text):
        return found
    by_item = np.lexsort([first, tests.owners[row], text])
    text, item, first, end = text[by_item], tests.owners[row[by_item]], first[by_item], end[by_item]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (first[1:] > end[:-1])
    heads = np.flatnonzero(new)
    starts, ends = first[heads], end[np.append(heads[1:], len(end)) - 1]
    places, inside = laid_out(starts, ends - starts)
    stretch = np.repeat(heads, ends - starts + 1)

    # Each item has its own numbers, so nothing is alike across items; 0 and 1 end items and stretches.
    used, sizes = np.unique(item), np.array([len(t) for t in tests.texts])
    own = len(tests.vocabulary) + 1
    numbers = np.ones(len(places), np.int64)
    numbers[inside] = 2 + item[stretch[inside]] * own + np.searchsorted(tests.vocabulary, hashes[places[inside]]) + 1
    listed = np.concatenate([np.append(2 + k * own + tests.texts[k].astype(np.int64), 0) for k in used])
    _, sequence = np.unique(np.concatenate([listed, numbers]), return_inverse=True)
    order, ranks = suffix_array(sequence, int(sizes[used].max()) + 1)
    items_at, texts_at = np.flatnonzero(order < len(listed)), np.flatnonzero(order >= len(listed))
    after = np.searchsorted(items_at, texts_at)
    near = [order[items_at[np.clip(k, 0, len(items_at) - 1)]] for k in (after - 1, after)]
    length = np.zeros(len(places), np.int64)
    here = order[texts_at]
    length[here - len(listed)] = np.maximum(*[common_lengths(ranks, here, other) for other in near])

    best = np.lexsort([places, -length, item[stretch], text[stretch]])
    groups = np.array([text[stretch[best]], item[stretch[best]]])
    best = best[np.append(True, (groups[:, 1:] != groups[:, :-1]).any(axis=0))]
    return text[stretch[best]], item[stretch[best]], places[best], places[best] + length[best]


def find_passages(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
    window: int = 10,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Add to each document the benchmark passages that it repeats word for word.

    New columns: n_words; n_hit, the words inside a found window; items, the
    sorted ids of the items found; spans, the first and end word of each
    stretch of overlapping matches; longest, for each item found, its id and
    the first and end word of the longest stretch shared with it.  A window is `window` consecutive words
    of an item, or all of a shorter one.  Documents are searched whole, each
    Arrow batch being a shard with its own suffix array.  A benchmark of more
    than `block_words` words is searched block by block, storing the documents
    in between, so that no process holds more than one block.
    Null texts have no words; without items nothing is found.
    """
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    match = T.ArrayType(T.StructType([T.StructField("item", T.StringType()), *span.elementType.fields]))
    kept = [c for c in (documents.columns if keep is None else keep) if c not in ("n_words", "n_hit", "items", "spans", "longest")]
    rows = documents.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_passage_text"))
    found: list[int] = []
    shared = None
    for number, tests in enumerate(item_blocks(items, item_id, item_text, window, block_words)):
        if shared:
            rows = stored(rows, "passages")
            shared.destroy()
        fields = [T.StructField(f"_items{number}", T.ArrayType(T.StringType())), T.StructField(f"_spans{number}", span), T.StructField(f"_longest{number}", match)]
        shared = documents.sparkSession.sparkContext.broadcast(tests)
        rows = map_texts(rows, "_passage_text", fields, _searcher(shared))
        found.append(number)
    rows = map_texts(rows, "_passage_text", [T.StructField("n_words", T.LongType())], lambda data, offsets: [np.diff(words(data, offsets)[3])], [c for c in rows.columns if c != "_passage_text"])
    both = lambda name, kind: F.concat(*[F.col(f"{name}{k}") for k in found]) if found else F.array().cast(kind)
    rows = rows.select(*[F.col(f"`{c}`") for c in kept], "n_words", F.array_sort(F.array_distinct(both("_items", "array<string>"))).alias("items"), F.array_sort(both("_spans", span)).alias("spans"), F.array_sort(both("_longest", match)).alias("longest"))
    merged = F.aggregate(
        "spans",
        F.array().cast(span),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(s))),
    )
    rows = rows.withColumn("spans", merged if len(found) > 1 else F.col("spans"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rows.withColumn("n_hit", hit)


def _searcher(shared):
    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        hashes, _, _, bounds = words(data, offsets)
        tests = shared.value
        texts, _, first, end = found = matches(hashes, bounds, tests)
        names, longest = ([[] for _ in range(len(offsets) - 1)] for _ in range(2))
        for text, item, a, b in zip(*(c.tolist() for c in longest_matches(hashes, found, tests))):
            names[text].append(tests.names[item])
            longest[text].append({"item": tests.names[item], "start": a - bounds[text], "end": b - bounds[text]})
        spans = [[] for _ in range(len(offsets) - 1)]
        order = np.lexsort([end, first])
        for text, a, b in zip(texts[order].tolist(), (first - bounds[texts])[order].tolist(), (end - bounds[texts])[order].tolist()):
            own = spans[text]
            if own and a <= own[-1]["end"]:
                own[-1]["end"] = max(own[-1]["end"], b)
            else:
                own.append({"start": a, "end": b})
        return [names, spans, longest]

    return measure
