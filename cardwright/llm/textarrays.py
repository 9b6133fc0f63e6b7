"""Texts of an Arrow batch as flat numpy arrays.

A batch's strings become one byte array with document offsets, so word
splitting, hashing and counting run over millions of characters at once. Very
long texts are never cut: a slice holds at least one whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random 64-bit value per byte, with A-Z sharing the values of a-z or not.
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of runs of texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        end = min(end, n)
        yield at, end, raw[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's range in that word list.

    A word is a run of bytes other than space and the control characters tab
    to carriage return, within one text.
    """
    solid = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(_WHITE[raw], out=solid[1:-1])
    here = solid[1:]
    starts = here & ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(raw))]
    starts[inner] |= here[inner]
    ends = ~here & solid[:-1]
    ends[inner] |= solid[inner]
    first, last = np.flatnonzero(starts[:len(raw)]), np.flatnonzero(ends)
    return first, last, np.searchsorted(first, offsets)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _BASE_INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
            if size > 8 * SLICE_BYTES:
                return up, down  # one very long text: not kept
            cls.up, cls.down = up, down
        return cls.up, cls.down


def span_hashes(raw: np.ndarray, first: np.ndarray, last: np.ndarray, fold: bool) -> np.ndarray:
    """64-bit hash of each byte range; ``fold`` treats A-Z as a-z."""
    up, down = _Powers.upto(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_CODES if fold else _BYTE_CODES)[raw] * up[:len(raw)], out=total[1:])
    return mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))


def word_shingles(raw: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct hashes of ``size`` consecutive words, case-folded.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    first, last, bounds = words(raw, offsets)
    codes = span_hashes(raw, first, last, fold=True)
    odd = [np.uint64(pow(_BASE, 2 * k + 3, 1 << 64)) for k in range(size)]
    n = max(0, len(codes) - size + 1)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        rolled += codes[k:k + n] * odd[k]
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(rolled[a:b - size + 1])
        elif b > a:
            part = sum(int(c) * int(m) for c, m in zip(codes[a:b], odd)) + (b - a)
            yield mix(np.array([part & _MASK], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
