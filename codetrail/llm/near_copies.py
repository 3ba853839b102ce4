"""Near copies of documents by min-max hashing.

A document is its set of distinct five-word shingles.  Each hash function gives
two signature values, the minimum and the maximum over the set, so a signature
of 240 values costs 120 hash evaluations per shingle.  Five values make a band;
documents that agree in a band are candidates.  At similarity 0.75 a pair
misses all 48 bands about twice in a million; texts of seven or eight words
do so about 43 times, because minimum and maximum of so few shingles depend
on each other.

Candidates are joined to clusters, and inside a cluster every pair is compared
on full sets, not on signatures.  A large cluster is cut into blocks and every
pair of blocks is compared in a task of its own, which returns a spanning
forest of the links it confirmed, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.llm.components import components
from codetrail.llm.texts import mixed, read_corpus, release_memory, slices, split_words, written

WORDS = 5
PERCENT = 75
BANDS, ROWS = 48, 5
#: A block holds about so many shingles, and so many documents at most.
BLOCK_SHINGLES, BLOCK_DOCS = 1_000_000, 1_500

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(words: np.ndarray, width: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if it is shorter."""
    n = len(words)
    if n == 0:
        return words
    width = min(width, n)
    runs = words[:n - width + 1]
    for k in range(1, width):
        runs = mixed(runs * _STEP + words[k:n - width + 1 + k])
    return np.unique(runs)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return [shingle_set(h) for h in words.per_text(words.hashes())]


def _set_keys(sets: list[np.ndarray]) -> list[bytes | None]:
    import xxhash
    return [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` keys for each (non-empty) set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    numbers = mixed(np.arange(1, BANDS * ROWS // 2 + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    keys = np.repeat(mixed(np.arange(BANDS, dtype=np.uint64))[:, None], len(sets), axis=1)
    for i, number in enumerate(numbers):
        hashed = values * number
        for j, low in enumerate((np.minimum, np.maximum)):
            band = (2 * i + j) // ROWS
            keys[band] = mixed(keys[band] * _STEP + low.reduceat(hashed, starts))
    return keys.T


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column(1))
        full = [s for s in sets if len(s)]
        # signatures of a few hundred texts at a time stay in the processor's cache
        bands = np.concatenate([np.empty((0, BANDS), np.uint64), *(band_keys(full[i:i + 200]) for i in range(0, len(full), 200))])
        offsets = np.cumsum([0, *(BANDS * (len(s) > 0) for s in sets)]).astype(np.int32)
        yield pa.record_batch([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(_set_keys(sets), pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
            names=["id", "n_shingles", "set_key", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 500):
        sets = shingle_sets(batch.column(0))
        offsets = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
        yield pa.record_batch([pa.array(_set_keys(sets), pa.binary()),
                               pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))],
                              names=["set_key", "shingles"])


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Boolean matrix: 100 * |intersection| >= percent * |union|."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # a shingle of one set is in no intersection
    new = np.cumsum(shared) - 1
    owner, keep = np.repeat(np.arange(n), sizes), shared[column]
    owner, column = owner[keep], new[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both, width = np.zeros((n, n), np.float32), 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        member = np.zeros((n, width), np.float32)
        member[owner[low:high], column[low:high] - start] = 1
        both += member @ member.T
    return 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes - both.astype(np.int64))


def spanning_forest(links: np.ndarray) -> list[tuple[int, int]]:
    unseen, edges = np.ones(len(links), bool), []
    for root in range(len(links)):
        if unseen[root]:
            unseen[root] = False
            todo = [root]
            while todo:
                at = todo.pop()
                new = np.flatnonzero(links[at] & unseen)
                unseen[new] = False
                edges += [(at, k) for k in new]
                todo += new.tolist()
    return edges


def _links(members: pd.DataFrame) -> pd.DataFrame:
    members = members.drop_duplicates("set_key")
    keys = members["set_key"].tolist()
    edges = spanning_forest(linked([np.asarray(s) for s in members["shingles"]])) if len(keys) > 1 else []
    if len(keys) > 100:
        release_memory()
    return pd.DataFrame({"a": [keys[i] for i, _ in edges], "b": [keys[j] for _, j in edges]})


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more.

    One row per input row: doc_id, n_shingles, component_id (the smallest id
    reachable over links) and kept (it is the row's own id).  Texts that are
    null or hold no word have no shingles, no links, and are their own group.
    Rows that repeat an id are alike in ``kept``.  A null id is never the
    smallest; a group of null ids only has a null component_id and is kept.
    Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(docs.mapInArrow(_signatures, "id long, n_shingles long, set_key binary, bands array<long>"),
                     "signatures")
    # copies of one set are one vertex from here on
    classes = (signed.filter("set_key is not null").groupBy("set_key")
               .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size")))
    banded = written(classes.select("set_key", F.explode("bands").alias("band")), "bands")
    pivots = (banded.groupBy("band").agg(F.min("set_key").alias("pivot"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    clusters = written(components(banded.join(pivots, "band").filter("set_key != pivot")
                                  .select(F.col("set_key").alias("a"), F.col("pivot").alias("b"))), "clusters")
    members = written(clusters.withColumnRenamed("v", "set_key")
                      .join(signed.filter("set_key is not null").groupBy("set_key")
                            .agg(F.min("id").alias("id"), F.first("n_shingles").alias("size")), "set_key"), "members")
    blocks = members.groupBy("root").agg(F.greatest(
        F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCS)).cast("int").alias("blocks"))
    # a member of block i meets blocks 0 to blocks-1, each pair of blocks once
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    wanted = members.select(F.coalesce("id", F.lit(-1)).alias("key")).distinct()
    sets = (docs.select(F.coalesce("id", F.lit(-1)).alias("key"), "text")
            .join(wanted.hint("shuffle_hash"), "key", "left_semi").select("text")
            .mapInArrow(_full_sets, "set_key binary, shingles array<long>"))
    links = (sets.join(members.join(blocks, "root").select("set_key", "root", F.explode(meets).alias("pair")), "set_key")
             .groupBy("root", "pair").applyInPandas(_links, "a binary, b binary"))
    roots = components(links)
    grouped = (signed.select("id", "n_shingles", "set_key")
               .join(roots.withColumnRenamed("v", "set_key"), "set_key", "left")
               .select("id", "n_shingles", F.coalesce("root", "set_key").alias("group")))
    smallest = grouped.filter("group is not null").groupBy("group").agg(F.min("id").alias("low"))
    return (grouped.join(smallest, "group", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("low", "id").alias("component_id"),
                    F.col("id").eqNullSafe(F.coalesce("low", "id")).alias("kept")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_copies` keeps, with all their columns."""
    kept = near_copies(docs, id_col, text_col).filter("kept").select(F.col(id_col).alias("of")).distinct()
    return (docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"))
            .join(kept, F.col("id").eqNullSafe(F.col("of")), "left_semi").select("row.*"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups among all documents of a folder."""
    return near_copies(read_corpus(spark, folder))
