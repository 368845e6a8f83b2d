"""Texts of an Arrow batch as flat numpy arrays: characters, words, shingles.

A batch's strings lie end to end in one byte buffer, so whole batches are cut
into words and hashed with a few array operations and no Python object per
text or word.  Null texts count as empty.  Work is done in blocks of whole
texts of about `BLOCK_BYTES`; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, n + 1 byte offsets) for blocks of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@cache
def _word_bytes() -> np.ndarray:
    """Per byte value: 0 if it ends a word, else a random odd-spread code; A-Z share the codes of a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64))
    letters = np.arange(256)
    codes[65:91] = codes[97:123]
    inside = ((letters >= 48) & (letters <= 57)) | ((letters | 32) >= 97) & ((letters | 32) <= 122) | (letters >= 128)
    return np.where(inside, codes | np.uint64(1), np.uint64(0))


def is_word_byte() -> np.ndarray:
    """Per byte value whether it stands inside a word."""
    return _word_bytes() != 0


@cache
def _powers(length: int, base: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(data: np.ndarray, offsets: np.ndarray, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(64-bit word hashes, word starts, word ends, n + 1 word offsets by text).

    A word is a longest run of ASCII letters, digits and non-ASCII characters;
    A-Z and a-z hash alike.  Starts and ends are byte positions in the block.
    With `first_bytes` only that much of each word is hashed: words that begin
    alike then hash alike.
    """
    code = _word_bytes()[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = code != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code * _powers(size, _BASE)[: len(data)], out=sums[1:])
    to = ends if first_bytes is None else np.minimum(ends, starts + first_bytes)
    hashes = (sums[to] - sums[starts]) * _powers(size, pow(_BASE, -1, 1 << 64))[starts]
    return mixed(hashes), starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` words from each word on; the last width - 1 places are cut off."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mixed(out)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code points, n + 1 character offsets by text) of a block."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    a = padded[leads]
    long = np.flatnonzero(a >= 0xC0)
    at, lead = leads[long], a[long]
    b, c, d = (padded[at + k] & 0x3F for k in (1, 2, 3))
    a[long] = np.where(
        lead < 0xE0,
        (lead & 0x1F) << 6 | b,
        np.where(lead < 0xF0, (lead & 0x0F) << 12 | b << 6 | c, (lead & 0x07) << 18 | b << 12 | c << 6 | d),
    )
    return np.minimum(a, 0x10FFFF), np.searchsorted(leads, offsets)


@cache
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for k in range(0x110000):
        if (c := chr(k)).isalpha():
            low = c.lower()
            table[k] = ord(low) if len(low) == 1 else k
    return table
