"""Fingerprint texts by content-defined chunks, and compare fingerprints for containment.

A gear hash over the last 8 bytes decides where a text is cut, so an insertion only moves the cuts near it.
Cutting is normalised: boundaries are rare before a chunk's normal size and frequent after it. A fingerprint
is the set of chunk digests with their lengths, as text of eight characters for each chunk.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa

from carelane.llm.hashing import range_hashes, text_slices

#: Sizes in bytes. The least is the gear hash's window, so that a cut depends on its own chunk only.
LEAST, NORMAL, MOST = 8, 16, 64
#: Hash bits that are 0 at a boundary, before and after the normal size.
STRICT, LOOSE = np.uint8(0b11111000), np.uint8(0b11100000)

_GEAR = np.random.default_rng(7).integers(0, 2**8, 256, dtype=np.uint8)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks ``(text, start, end)`` of the texts that stand one after the other in ``data``."""
    gear = _GEAR[data]
    shift = 1
    while shift < LEAST:  # doubles the window until it holds the least chunk
        gear[shift:] = gear[shift:] + (gear[:-shift] << np.uint8(shift))
        shift *= 2
    never = np.iinfo(np.int64).max
    strict, loose = (np.append(np.flatnonzero(gear & mask == 0) + 1, never) for mask in (STRICT, LOOSE))
    text = np.flatnonzero(np.diff(offsets) > 0)
    start, chunks = offsets[text], []
    while len(text):
        end = strict[np.searchsorted(strict, start + LEAST)]
        late = end >= start + NORMAL
        end[late] = loose[np.searchsorted(loose, start[late] + NORMAL)]
        end = np.minimum(np.minimum(end, start + MOST), offsets[text + 1])
        chunks.append((text, start, end))
        more = end < offsets[text + 1]
        text, start = text[more], end[more]
    return tuple(np.concatenate([c[i] for c in chunks]) if chunks else np.zeros(0, np.int64) for i in range(3))


def fingerprints(texts: pa.Array) -> list[str]:
    """A fingerprint for each whole text; equal texts have equal ones, and a null or empty text has an empty one."""
    out = []
    for _, data, offsets in text_slices(texts):
        text, start, end = chunk_ends(data, offsets)
        marks = range_hashes(data, start, end) >> np.uint64(24) << np.uint64(8) | (end - start).astype(np.uint64)
        order = np.lexsort((marks, text))
        marks = marks[order].view(np.uint8).reshape(-1, 8)[:, :6]
        edges = np.searchsorted(text[order], np.arange(len(offsets)))
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            own = marks[lo:hi]
            again = (own[1:] == own[:-1]).all(1)
            out.append(base64.b64encode(own[np.append(True, ~again)[: len(own)]].tobytes()).decode())
    return out


def _digests(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (0, 2))).view(np.uint64).ravel()


def containment(a: str, b: str) -> float:
    """Share of the smaller text, by length of its distinct chunks, that the other contains too.

    1 for equal fingerprints, also empty ones; 0 if only one is empty.
    """
    if a == b:
        return 1.0
    one, two = _digests(a), _digests(b)
    shared, all_one, all_two = (int((x & np.uint64(255)).sum()) for x in (np.intersect1d(one, two, assume_unique=True), one, two))
    return shared / max(min(all_one, all_two), 1)
