"""Tables of bits that tell which 64-bit codes are wanted.

A table says yes for every code it was made of and, seldom, for another one.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each code, and at most 2**30 of them (128 MB to broadcast).
BITS_EACH, MOST_BITS = 16, 30


def member(table: np.ndarray | None, codes: np.ndarray) -> np.ndarray:
    """Which of ``codes`` (uint64) the table knows; without a table, all."""
    if table is None:
        return np.ones(len(codes), bool)
    mask = np.uint64(len(table) * 8 - 1)
    cells = [(codes & mask).astype(np.int64), (codes >> np.uint64(32) & mask).astype(np.int64)]
    return np.logical_and(*(table[c >> 3] >> (c & 7).astype(np.uint8) & 1 for c in cells)).astype(bool)


def bit_table(codes: DataFrame) -> Broadcast:
    """A table with two bits set for every value of the column ``code``."""
    bits = min(MOST_BITS, max(20, (BITS_EACH * codes.count()).bit_length()))
    mask = F.lit((1 << bits) - 1)
    cell = F.explode(F.array(F.col("code").bitwiseAND(mask) + 1, F.shiftrightunsigned("code", 32).bitwiseAND(mask) + 1))
    parts = (codes.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    table = np.zeros((1 << bits) // 8, np.uint8)
    for part, found in parts.toLocalIterator():
        table[(part - 1) * 4096:part * 4096] = np.frombuffer(found, np.uint8)
    return codes.sparkSession.sparkContext.broadcast(table)
