"""Give equal stretches of a text block one slot of a table: an open-addressed hash table of numpy arrays.

All stretches are entered at once.  Each takes the slot of its xxHash64; where
several different ones want the same slot, one owns it and the others move on
to the next.  Bytes are compared, so different stretches never share a slot.
"""

from __future__ import annotations

import numpy as np
import xxhash

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; `data` ends with eight spare bytes."""
    return np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """xxHash64 of each stretch of `data`, which ends with eight spare bytes."""
    eights = _eights(data)
    out = sizes.astype(np.uint64) + _P5
    done = np.zeros(len(sizes), np.int64)
    while len(some := np.flatnonzero((sizes < 32) & (sizes - done >= 8))):
        lane = _turned(eights[starts[some] + done[some]] * _P2, 31) * _P1
        out[some] = _turned(out[some] ^ lane, 27) * _P1 + _P4
        done[some] += 8
    some = np.flatnonzero((sizes < 32) & (sizes - done >= 4))
    four = eights[starts[some] + done[some]] & np.uint64(0xFFFFFFFF)
    out[some] = _turned(out[some] ^ (four * _P1), 23) * _P2 + _P3
    done[some] += 4
    while len(some := np.flatnonzero((sizes < 32) & (sizes > done))):
        byte = data[starts[some] + done[some]].astype(np.uint64)
        out[some] = _turned(out[some] ^ (byte * _P5), 11) * _P1
        done[some] += 1
    out = (out ^ (out >> np.uint64(33))) * _P2
    out = (out ^ (out >> np.uint64(29))) * _P3
    out ^= out >> np.uint64(32)
    if len(long := np.flatnonzero(sizes >= 32)):
        whole = data.tobytes()
        out[long] = [xxhash.xxh64_intdigest(whole[a : a + n]) for a, n in zip(starts[long].tolist(), sizes[long].tolist())]
    return out


def equal_spans(data: np.ndarray, first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the stretches of `sizes` bytes at two places are alike; `data` ends with eight spare bytes."""
    eights, alike, at = _eights(data), np.ones(len(sizes), bool), 0
    left = np.flatnonzero(first != second)
    while len(left := left[alike[left] & (sizes[left] > at)]):
        unused = np.uint64(8) * (8 - np.minimum(sizes[left] - at, 8)).astype(np.uint64)
        alike[left] = ((eights[first[left] + at] ^ eights[second[left] + at]) << unused) == 0
        at += 8
    return alike


def intern_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slot of each stretch, for each slot a stretch that has it or -1).

    Slots are at most half full.  `data` ends with eight spare bytes.
    """
    keys = span_hashes(data, starts, sizes)
    table = np.full(1 << max(4, int(2 * len(keys)).bit_length()), -1, np.int64)
    slots = (keys & np.uint64(len(table) - 1)).astype(np.int64)
    open_ = np.arange(len(keys))
    while len(open_):
        wanted = slots[open_]
        free = table[wanted] < 0
        table[wanted[free]] = open_[free]
        owner = table[wanted]
        same = (keys[owner] == keys[open_]) & (sizes[owner] == sizes[open_])
        same[same] = equal_spans(data, starts[owner[same]], starts[open_[same]], sizes[open_[same]])
        open_ = open_[~same]
        slots[open_] = (slots[open_] + 1) & (len(table) - 1)
    return slots, table
