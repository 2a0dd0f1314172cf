"""A filter of fixed size that tells which 64-bit keys can't be in a table.

It only saves work: keys that pass by chance are sorted out where rows meet.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def key_filter(keys: DataFrame, key_col: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for each value that the last ``bits`` bits of a key take: 8 MB by default, however many keys there are."""
    cell = F.col(key_col).bitwiseAND((1 << bits) - 1)
    words = (
        keys.select(F.shiftright(cell, 6).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast({key_col} & 63 AS int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def maybe_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys (unsigned) that the filter's table can't hold."""
    cell = keys & np.uint64(len(table) * 64 - 1)
    return (table[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
