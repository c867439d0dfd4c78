"""A set of 64-bit hashes as a bit table of fixed size, to skip rows that cannot join.

The table may say yes to a hash that was never put in, never no to one that was, so
a join after it stays exact.  Its size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
BLOCK = 1 << 15  # bits in one value of bitmap_construct_agg


def build_filter(hashes: DataFrame, value: Column) -> np.ndarray:
    """Bytes of the table: BITS / 8 of them, made in blocks on the executors."""
    place = F.pmod(value, F.lit(BITS))
    blocks = hashes.select(F.floor(place / BLOCK).alias("block"), (place % BLOCK).alias("bit")) \
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    table = np.zeros(BITS // 8, np.uint8)
    for row in blocks.toLocalIterator():
        table[row.block * BLOCK // 8:(row.block + 1) * BLOCK // 8] = np.frombuffer(bytes(row.bits), np.uint8)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(BITS - 1)
    return table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
