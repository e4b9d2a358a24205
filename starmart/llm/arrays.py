"""Texts of an Arrow batch as flat numpy arrays: words, their hashes and rolling windows.

Everything works on the UTF-8 bytes of many texts at once, so no Python code runs per word.
Separators are ASCII bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_WHITESPACE = [0x20, *range(0x09, 0x0E)]

# Byte tables: True where a byte belongs to a word.
SPACED = np.ones(256, bool)
SPACED[_WHITESPACE] = False
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that one piece holds about CHUNK_BYTES of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts (one more entry than texts)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the first word of each text (one more entry than texts)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers[base] = (both[0], both[1])
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is usable."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    forward, inverse = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[: len(values)], out=total[1:])
    return total, inverse


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span."""
    total, inverse = _sums(_BYTE_VALUES[data], _BYTE_BASE)
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of every `length` bytes."""
    total, inverse = _sums(_BYTE_VALUES[data], _BYTE_BASE)
    n = max(0, len(data) - length + 1)
    return mix((total[length : length + n] - total[:n]) * inverse[:n])


def word_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every `length` consecutive words, from the words' hashes."""
    total, inverse = _sums(hashes, _WORD_BASE)
    n = max(0, len(hashes) - length + 1)
    return mix((total[length : length + n] - total[:n]) * inverse[:n])


def starts_of_windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """Mask over all items: True where `length` items from here on belong to one text."""
    n = int(bounds[-1])
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    return left >= length


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Mask over n items: True inside any of the spans."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Sorted places that hold the (rightmost) least value of some `width` neighbours.

    Equal stretches of `width` values choose equal places, wherever they stand.
    """
    n = len(values) - width + 1
    if n < 1:
        return np.zeros(0, np.int64)
    # Least value of each stretch from two overlapping stretches of a power of two.
    size, least, place = 1, values, np.arange(len(values), dtype=np.int32)

    def lower(a, i, b, j):
        right = b <= a
        return np.where(right, b, a), np.where(right, j, i)

    while 2 * size <= width:
        least, place = lower(least[:-size], place[:-size], least[size:], place[size:])
        size *= 2
    if size < width:
        gap = width - size
        least, place = lower(least[:-gap], place[:-gap], least[gap:], place[gap:])
    return np.unique(place).astype(np.int64)
