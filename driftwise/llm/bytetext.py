"""Vectorised word and shingle hashing on the UTF-8 bytes of Arrow text columns.

Words are runs of bytes outside ``[\\x20\\x09-\\x0D]`` with A-Z lowered. All
functions take the bytes of many texts at once, so no step runs per word in
Python. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED = BYTE_VALUE.copy()
_LOWERED[65:91] = BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
CHUNK_BYTES = 1 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and where each text starts (nulls are empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_chunks(bounds: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` bytes each; a longer text is a range of its own."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its first byte, and for each text the number of words before it."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    word = ~_IS_SPACE[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ~word[:-1]
    cut[bounds] = True
    starts = np.flatnonzero(word & cut[:-1])
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = ~word
    gap[bounds] = True
    ends = np.flatnonzero(word & gap[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWERED[data] * powers(BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(BASE_INVERSE, len(data))[starts])
    return hashes, starts, np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes, _, first = word_hashes(data, bounds)
    run = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        run[: len(hashes) - j] += mix(hashes[j:] + np.uint64(j + 1))
    run = mix(run)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(run[a : b - size + 1]))
        elif b > a:
            short = np.uint64(0)
            with np.errstate(over="ignore"):
                for j, h in enumerate(hashes[a:b]):
                    short += mix(np.array([h + np.uint64(j + 1)]))[0]
                sets.append(mix(np.array([short + np.uint64(b - a)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
