"""Vectorised hashing of words and byte ranges in batches of texts, for use inside Spark tasks.

Texts are read straight from Arrow's buffers and handled in slices of bounded size, so memory
follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
SLICE_TEXTS = 4096
#: Shingle hashes keep this many bits, so that a text's number within its slice fits above them.
SHINGLE_BITS = 52

_ROOT = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _power(root: int, n: int) -> np.ndarray:
    known = _powers.get(root)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), root % 2**64, np.uint64)
        known[0] = 1
        _powers[root] = known = np.multiply.accumulate(known)
    return known


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    n = len(data) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(_TABLE[data] * _power(_ROOT, n)[: n - 1], out=sums[1:])
    back = _power(pow(_ROOT, -1, 2**64), n)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z lower-cased) and the words per text."""
    data = _LOWER[data]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = inside[ends]
    counts = np.diff(np.searchsorted(starts, offsets))
    return range_hashes(data, starts, np.flatnonzero(last) + 1), counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words per text, ascending, and how many each text has.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    words, counts = word_hashes(data, offsets)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), shingles)
    within = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    at = (np.cumsum(counts) - counts)[text] + within
    value = np.zeros(len(text), np.uint64)
    words = np.append(words, np.uint64(0))
    for k in range(width):
        word = np.where(k < counts[text], words[np.minimum(at + k, len(words) - 1)], np.uint64(1))
        value = value * np.uint64(0xD6E8FEB86659FD93) + word
    value = mix(value) >> np.uint64(64 - SHINGLE_BITS)
    value |= text.astype(np.uint64) << np.uint64(SHINGLE_BITS)
    value.sort()
    if len(value):
        value = value[np.append(True, value[1:] != value[:-1])]
    sizes = np.bincount((value >> np.uint64(SHINGLE_BITS)).astype(np.int64), minlength=len(counts))
    return value & np.uint64(2**SHINGLE_BITS - 1), sizes
