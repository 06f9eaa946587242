"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than the ASCII white space characters; A-Z count
as a-z. Every word becomes a 64-bit hash, computed for a whole column at once
from prefix sums of a polynomial in the bytes, so no Python string is made per
word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = bytes([0x20, *range(0x09, 0x0E)])
# Per byte: 0 for a separator, else 1.
SPACED = bytes(b not in WHITE for b in range(256))
# Per byte: itself, A-Z as a-z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 14  # bytes hashed at a time, so that the work stays in the processor's cache


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: int = 1, size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text each; a
    longer text is a slice of its own."""
    bounds = text_bytes(batch.column(column))[1]
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def translated(data: np.ndarray, table: bytes) -> np.ndarray:
    """Each byte replaced by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), dtype=np.uint8)


def word_spans(data: np.ndarray, bounds: np.ndarray, inner: bytes = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word, a run of bytes that `inner` maps
    to 1; words never cross a text's bounds."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = translated(data, inner).view(bool)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    opening, closing = bounds[:-1][filled], bounds[1:][filled] - 1
    first[opening] = inside[opening]
    last[closing] = inside[closing]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are ascending and disjoint."""
    out = np.empty(len(start), dtype=np.uint64)
    inverse = pow(BASE, -1, 1 << 64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLICE_BYTES, side="right")))
        low, size = start[i], int(end[j - 1] - start[i])
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(translated(data[low : low + size], LOWER) * _power_table(BASE, size), out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * _power_table(inverse, size)[s])
        i = j
    return out


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text column in order, and each text's bounds in them."""
    data, bounds = text_bytes(texts)
    start, end = word_spans(data, bounds)
    return hash_spans(data, start, end), np.searchsorted(start, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `size` consecutive words, sorted. A text
    with fewer words has its whole sequence as its only shingle; one without
    words has none."""
    rolled = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled += words[k : k + len(rolled)] * np.uint64(2 * k + 3)
        rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            own = np.sort(rolled[a : b - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for w in words[a:b]:
                short = mix(short * np.uint64(31) + w)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
