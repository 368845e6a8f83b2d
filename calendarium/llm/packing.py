"""Pack tokenised documents into sequences of fixed length, leaving as little room as possible.

Sequences differ only in the lengths they hold, so packing works on how many
pieces there are of each length: a table no longer than a sequence, however
many documents there are.  Small sets that provably are in some best packing
are fixed first (the dominance rules of Martello and Toth); the rest goes, longest
first, where it leaves least room.  Each piece then finds its sequence from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendarium.llm.frames import map_texts, numbered, stored
from calendarium.llm.interning import intern_spans

SEQUENCE = 1024
END_OF_DOCUMENT = 2

PIECES = T.ArrayType(
    T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])
)


class Stretches:
    """Token ids of stretches of text, as little-endian 32-bit numbers; short ones are remembered until memory is full."""

    most_entries, most_bytes = 1_000_000, 64

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def encoded(self, stretches: list[bytes]) -> list[bytes]:
        """The ids of different stretches."""
        found = [self.known.get(s) for s in stretches]
        missing = [k for k, ids in enumerate(found) if ids is None]
        encoded = self.tokenizer.encode_batch_fast([stretches[k].decode() for k in missing], add_special_tokens=False)
        for k, e in zip(missing, encoded):
            found[k] = array("I", e.ids).tobytes()
            if len(stretches[k]) <= self.most_bytes and len(self.known) < self.most_entries:
                self.known[stretches[k]] = found[k]
        return found

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text of a block; each different stretch is looked up once."""
        cuts, whole = token_cuts(data, offsets), data.tobytes()
        starts, sizes = cuts[:-1], np.diff(cuts)
        slots, table = intern_spans(np.concatenate([data, np.zeros(8, np.uint8)]), starts, sizes)
        used = np.flatnonzero(table >= 0)
        first = starts[table[used]]
        found = self.encoded([whole[a:b] for a, b in zip(first.tolist(), (first + sizes[table[used]]).tolist())])
        flat, lengths = np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)
        number = np.zeros(len(table), np.int64)
        number[used] = np.arange(len(used))
        number = number[slots]
        ends = np.cumsum(lengths[number])
        shift = (np.cumsum(lengths) - lengths)[number] - (ends - lengths[number])
        out = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, lengths[number])]
        bounds = np.concatenate([[0], ends])[np.searchsorted(cuts, offsets)].tolist()
        return [out[a:b] for a, b in zip(bounds, bounds[1:])]


def token_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places in a block where a byte-level tokenizer starts anew whatever stands around them.

    It never joins an ASCII letter with what follows unless that is a letter
    too, keeps a single space with the visible character after it, and a
    single line break by itself.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    if n > 2:
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        # Visible ASCII, or a letter of two bytes: no white space starts with C3 or more there.
        shown = (data > 32) & (data < 127)
        lead = (data >= 0xC3) & (data <= 0xDF)
        before, after = shown.copy(), shown | lead
        before[1:] |= lead[:-1]
        cut[1:n] |= letter[:-1] & ~letter[1:] & (data[1:] < 128)
        cut[1 : n - 1] |= (data[1:-1] == 32) & before[:-2] & after[2:]
        cut[2:n] |= (data[1:-1] == 10) & before[:-2] & after[2:]
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def _stretches(tokenizer_json: str) -> Stretches:
    return Stretches(tokenizer_json)


def cut_pieces(ids: bytes, capacity: int) -> list[dict]:
    """Pieces of a document's ids: all hold `capacity` ids but the first, which holds what is over."""
    size = len(ids) // 4
    first = size - (-(-size // capacity) - 1) * capacity
    starts = [0, *range(first, size, capacity)]
    return [
        {"piece": n, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])} for n, (a, b) in enumerate(zip(starts, [*starts[1:], size]))
    ]


def token_pieces(documents: DataFrame, tokenizer_json: str, text: str = "text", keep: list[str] | None = None, capacity: int = SEQUENCE, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row for each piece of each document: piece, start, length and the CRC-32 of its ids.

    A document is its text's ids, then `end_id`; names of special tokens in a text are
    ordinary text.  Null and empty texts are the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        return [[cut_pieces(ids.tobytes() + end, capacity) for ids in _stretches(shared.value).ids(data, offsets)]]

    new = {f.name for f in PIECES.elementType.fields}
    kept = [c for c in (documents.columns if keep is None else keep) if c not in new]
    cut = map_texts(documents, text, [T.StructField("_pieces", PIECES)], measure, kept)
    return cut.select(*[F.col(f"`{c}`") for c in kept], F.inline("_pieces"))


def companions(size: int, others: np.ndarray, capacity: int) -> tuple[int, ...] | None:
    """What to put beside a piece of `size` so that no other choice is better; None if no choice is proven best.

    `others` counts the other pieces by length.  One choice is as good as
    another if its pieces can take the places of the other's pieces, each of
    them standing for one or several that are no longer together.
    """
    room = capacity - size
    fitting = np.flatnonzero(others[: room + 1])
    if not len(fitting):
        return ()
    largest = int(fitting[-1])
    smallest = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
    if largest == room or smallest[:2].sum() > room or len(smallest) < 2:
        return (largest,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two more fit.
    partner = fitting[np.searchsorted(fitting, room - fitting, side="right") - 1]
    paired = (fitting + partner <= room) & ((partner != fitting) | (others[fitting] > 1))
    single = np.flatnonzero(~paired & (fitting + partner <= room))
    best = int((fitting + partner)[paired].max(initial=0))
    for k in single:  # a length that occurs once cannot be its own partner
        if k:
            best = max(best, int(fitting[k] + fitting[k - 1]))
    if largest >= best:
        return (largest,)
    rest = others.copy()
    rest[largest] -= 1
    second = np.flatnonzero(rest[: room - largest + 1])
    if not len(second):
        return None
    above = np.flatnonzero(others[second[-1] + 1 : room + 1])[:2] + second[-1] + 1
    two = np.repeat(above, np.minimum(others[above], 2))[:2]
    return (largest, int(second[-1])) if len(two) < 2 or two.sum() > room else None


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Fix the sets that provably are in a best packing; returns (set, how often) and the counts left over.

    A set stays proven while all its lengths are there, so it is fixed as
    often as they last.  Removing pieces can prove more sets: lengths are
    gone through again until nothing changes.
    """
    left, fixed, changed = counts.copy(), [], True
    while changed:
        changed = False
        for size in np.flatnonzero(left)[::-1].tolist():
            while left[size]:
                left[size] -= 1
                beside = companions(size, left, capacity)
                left[size] += 1
                if beside is None:
                    break
                need = Counter((size, *beside))
                times = min(int(left[s]) // n for s, n in need.items())
                for s, n in need.items():
                    left[s] -= n * times
                fixed.append(((size, *beside), times))
                changed = True
    return fixed, left


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the open sequence that it leaves with least room; (set, how often)."""
    open_: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for size in np.flatnonzero(counts)[::-1].tolist():
        left, room = int(counts[size]), size
        while left:
            while room < capacity and not open_[room]:
                room += 1
            held, times = open_[room].pop() if open_[room] else ((), left)
            # A sequence stays the tightest one that fits until the next piece no longer does.
            each = min(room // size, left)
            filled = min(times, left // each)
            if times > filled and held:
                open_[room].append((held, times - filled))
            open_[room - each * size].append((held + (size,) * each, filled))
            left -= each * filled
    return [group for groups in open_ for group in groups]


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from how many there are of each.

    Rows of (length, first piece of that length, first sequence, pieces a
    sequence, first offset): runs of pieces that fill one sequence after
    another alike.
    """
    fixed, left = reduce_by_dominance(counts, capacity)
    runs, sequence, taken = [], 0, Counter()
    for held, times in fixed + best_fit(left, capacity):
        offset = 0
        for size, each in Counter(held).items():
            runs.append((size, taken[size], sequence, each, offset))
            taken[size] += each * times
            offset += each * size
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: str = "length", order: list[str] | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Give each piece a sequence_id and its offset there; sequences have no gap between pieces.

    `length` is between 1 and `capacity`.  `order` names columns that tell
    rows apart, so that reruns agree; by default all.  Only the number of
    pieces of each length passes through the driver.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy(F.col(length).alias("length")).count().collect():
        if row["length"] is None or not 1 <= row["length"] <= capacity:
            raise ValueError(f"a piece of length {row['length']} does not fit a sequence of {capacity}")
        counts[row["length"]] = row["count"]
    runs = plan_sequences(counts, capacity)
    firsts = runs[:, 0] << 44 | runs[:, 1]

    def find(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        size, number = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (sizes, numbers))
        run = runs[np.searchsorted(firsts, size << 44 | number, side="right") - 1]
        within = number - run[:, 1]
        places = [run[:, 2] + within // run[:, 3], run[:, 4] + within % run[:, 3] * size]
        return pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in places], names=["sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    each = numbered(pieces.select(*[F.col(f"`{c}`") for c in kept]), [length], [F.col(f"`{c}`") for c in (order or kept)], "_number")
    placed = F.arrow_udf(find, "sequence_id long, offset long").asNondeterministic()(F.col(length), F.col("_number"))
    return each.withColumn("_placed", placed).select(*[F.col(f"`{c}`") for c in kept], "_placed.sequence_id", "_placed.offset")


def pack_documents(documents: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id", capacity: int = SEQUENCE, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise documents with a byte-level tokenizer and pack them; see `token_pieces` and `pack`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = token_pieces(documents, file.read(), text, [key], capacity, end_id)
    return pack(stored(pieces, "pieces"), order=[key, "piece", "ids_crc32"], capacity=capacity)
