"""Where the words of texts lie in their bytes, and hashes of them, for chunks of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from driftwise.llm.bytetext import BASE, BASE_INVERSE, BYTE_VALUE, mix, powers

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CHUNK_BYTES = 1 << 21


def chunks(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``most`` bytes that end where a text ends or after a byte marked in ``breaks``."""
    at = 0
    while at < len(data):
        end = at + most
        if end < len(data):
            end = int(bounds[np.searchsorted(bounds, end)])
            step = at + most
            while step < end:
                inside = np.flatnonzero(breaks[data[step : min(step + most, end)]])
                if len(inside):
                    end = step + int(inside[0]) + 1
                step += most
        end = min(end, len(data))
        yield at, end
        at = end


def word_spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes that aren't marked in ``between``; runs don't cross ``bounds``."""
    word = ~between[data]
    before = np.zeros(len(data), bool)
    before[1:] = word[:-1]
    before[bounds[bounds < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = word[1:]
    after[bounds[(bounds > 0) & (bounds <= len(data))] - 1] = False
    return np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
