"""Count-min sketches of anchors: which passages may occur more than once.

An anchor of a window is its smallest n-gram by hash.  Equal windows have equal
anchors, so a passage can only be repeated if its anchors are, and neighbouring
windows mostly share theirs, which makes anchors a small part of all positions.

Every task counts its anchors into a sparse sketch of two rows; owners of cell
ranges add the sketches up.  Cells only ever hold too much, never too little:
no repeated window is lost.  The sketch has a fixed largest size.  On a corpus
too large for it more unique windows look repeated, which costs time but
changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from codetrail.llm.texts import mixed, slices

ROWS, SHARD_BITS = 2, 20
#: At most 2**28 cells in a row: 64 MB of bits to broadcast.
MOST_BITS = 28

_STEP = np.uint64(0x9E3779B97F4A7C15)


def sliding(low: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, in log2(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = low(values[:len(values) - step], values[step:])
        done += step
    return values


def anchors(grams: np.ndarray, per_window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of every window of ``per_window`` n-grams, and which n-grams are anchors."""
    low = sliding(np.minimum, grams, per_window)
    edge = np.zeros(per_window - 1, np.uint64)
    return low, sliding(np.maximum, np.concatenate([edge, low, edge]), per_window) == grams


def cells(grams: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mixed(grams + np.uint64(row + 1) * _STEP) >> np.uint64(64 - bits)).astype(np.int64)


def repeated_anchors(texts: DataFrame, anchors_of: Callable[[pa.Array], Iterator[np.ndarray]], documents: int) -> Broadcast:
    """Bits of the merged sketch: cells that were counted twice or more.

    ``anchors_of`` gives arrays of anchor hashes for a column of texts.
    """
    bits = min(MOST_BITS, max(SHARD_BITS, (256 * documents).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a task keeps what it found until there is enough to count together
        found, size = [], 0

        def sketch() -> Iterator[pa.RecordBatch]:
            values = np.concatenate(found)
            for row in range(ROWS):
                cell, n = np.unique(cells(values, row, bits), return_counts=True)
                cell = np.sort(np.concatenate([cell, cell[n > 1]]))  # 2 stands for any number above 1
                cuts = np.searchsorted(cell, np.arange(0, (1 << bits) + 1, 1 << SHARD_BITS))
                offsets = pa.array(cuts.astype(np.int32))
                yield pa.record_batch([pa.array(np.arange(len(cuts) - 1) + (row << 16), pa.int32()),
                                       pa.ListArray.from_arrays(offsets, pa.array((cell % (1 << SHARD_BITS)).astype(np.int32)))],
                                      names=["shard", "cells"])
        for batch in slices(batches, 500):
            for values in anchors_of(batch.column(0)):
                found.append(values)
                size += len(values)
            if size > 4_000_000:
                yield from sketch()
                found, size = [], 0
        if found:
            yield from sketch()

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << SHARD_BITS, np.uint8)
        for part in parts["cells"]:
            cell, n = np.unique(part, return_counts=True)
            total[cell] = np.minimum(total[cell] + n, 2)
        return pd.DataFrame({"shard": parts["shard"].iloc[:1], "bits": [np.packbits(total > 1).tobytes()]})

    merged = (texts.mapInArrow(count, "shard int, cells array<int>").groupBy("shard")
              .applyInPandas(merge, "shard int, bits binary").toPandas())
    table = np.zeros((ROWS, 1 << (bits - 3)), np.uint8)
    for shard, part in zip(merged["shard"], merged["bits"]):
        start = (shard % (1 << 16)) << (SHARD_BITS - 3)
        table[shard >> 16, start:start + len(part)] = np.frombuffer(part, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(table)


def maybe_repeated(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    bits = int(table.shape[1]).bit_length() + 2
    result = np.ones(len(grams), bool)
    for row in range(ROWS):
        cell = cells(grams, row, bits)
        result &= (table[row, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return result
