"""Removing passages that occur earlier in the corpus.

A window is 20 consecutive words.  A count-min sketch says which windows may be
repeated; only these are grouped exactly.  Neighbouring windows with one anchor
form a stretch.  Stretches with equal words are settled as a whole: all but the
first go.  Only where a first stretch shares its anchor with other stretches are
its windows compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.llm.sketches import anchors, maybe_repeated, repeated_anchors
from codetrail.llm.texts import mixed, read_corpus, slices, split_words, utf8_rows, written

WINDOW, GRAM = 20, 10
#: Windows of a stretch, at most (only periodic text has longer ones).
STRETCH = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _runs(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``width`` words."""
    runs = words[:len(words) - width + 1] + np.uint64(seed)
    for k in range(1, width):
        runs = runs * _STEP + words[k:len(words) - width + 1 + k]
    return mixed(runs)


def _anchors_of(texts: pa.Array) -> Iterator[np.ndarray]:
    words = split_words(texts)
    for text in words.per_text(words.hashes()):
        if len(text) >= WINDOW:
            grams = _runs(text, GRAM)
            yield grams[anchors(grams, WINDOW - GRAM + 1)[1]]


def _stretches(text: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and two hashes of each stretch of possibly
    repeated windows, and whether its anchor occurs in it twice."""
    grams = _runs(text, GRAM)
    low, _ = anchors(grams, WINDOW - GRAM + 1)
    at = np.flatnonzero(maybe_repeated(table, low))
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(at) > 1) | (low[at[1:]] != low[at[:-1]])
    first = np.flatnonzero(fresh)
    place = np.arange(len(at)) - np.repeat(first, np.diff([*first, len(at)]))
    first = np.flatnonzero(place % STRETCH == 0)
    start, n = at[first], np.diff([*first, len(at)])
    windows = _runs(text, WINDOW)
    # the windows of a stretch, in order, stand for its words
    order = (place % STRETCH + 1).astype(np.uint64)
    keys = [np.add.reduceat(mixed(windows[at] * np.uint64(2 * k + 3) ^ order * _STEP), first) for k in range(2)] if len(at) else [at, at]
    last = np.minimum(start + n + WINDOW - GRAM, len(grams))
    anchor = low[start]
    twice = np.fromiter((np.count_nonzero(grams[s:e] == a) > 1 for s, e, a in zip(start, last, anchor)), bool, len(start))
    return start, n, anchor, *keys, twice


def _find(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = broadcast.value
        for batch in slices(batches, 500):
            words = split_words(batch.column(2))
            for row, text in enumerate(words.per_text(words.hashes())):
                if len(text) < WINDOW:
                    continue
                start, n, anchor, a, b, twice = _stretches(text, table)
                if len(start):
                    yield pa.record_batch([
                        pa.array([batch.column(0)[row].as_py()] * len(start), pa.int64()), pa.array([batch.column(1)[row].as_py()] * len(start), pa.int64()),
                        pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(a.view(np.int64)),
                        pa.array(b.view(np.int64)), pa.array(twice)],
                        names=["id", "text_hash", "start", "n", "anchor", "a", "b", "twice"])
    return run


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, anchor and hash of every window of the given stretches of texts."""
    for batch in slices(batches, 500):
        words = split_words(batch.column(2))
        for row, text in enumerate(words.per_text(words.hashes())):
            stretches, windows = batch.column(3)[row].values, _runs(text, WINDOW)
            start, n, anchor = (stretches.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            same = lambda k: pa.array([batch.column(k)[row].as_py()] * len(at), pa.int64())
            yield pa.record_batch([same(0), same(1), pa.array(at.astype(np.int32)), pa.array(np.repeat(anchor, n)), pa.array(windows[at].view(np.int64))],
                                  names=["id", "text_hash", "start", "anchor", "window"])


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its removed ranges of words."""
    for batch in slices(batches, 500):
        n_words, n_removed, digests = [], [], []
        for text, starts, ends in zip(utf8_rows(batch.column(1).fill_null("")), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            words = text.split()
            if starts:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, starts, 1)
                np.add.at(depth, ends, -1)
                keep = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
                kept = [words[i] for i in keep]
            else:
                kept = words
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())],
                              names=["id", "n_words", "n_removed", "kept_sha256"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a window which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document; a null id comes first.  Windows are judged on the input.  One row
    per input row: doc_id, n_words, n_removed and kept_sha256 (of the words
    left, joined by one space).  Null texts have no words.  Rows that repeat id
    and text are one document: neither is earlier than the other.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    table = repeated_anchors(docs.select("text"), _anchors_of, docs.count())
    found = written(docs.mapInArrow(_find(table), "id long, text_hash long, start int, n int, anchor long, a long, b long, "
                                                  "twice boolean"), "stretches")
    place = F.struct("id", "start")
    firsts = written(found.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"),
                                                 F.min_by(F.struct("text_hash", "n", "anchor", "twice"), place).alias("of")), "firsts")
    later = (found.select("id", "text_hash", "start", "n", "a", "b").join(firsts.filter("times > 1").select("a", "b", "first"), ["a", "b"])
             .filter(place > F.col("first")).select("id", "text_hash", "start", (F.col("start") + F.col("n") + WINDOW - 1).alias("end")))
    shared = firsts.groupBy("of.anchor").agg(F.count(F.lit(1)).alias("contents"), F.max("of.twice").alias("twice")).filter("contents > 1 or twice")
    # texts are read again for the windows of these stretches alone
    contested = (firsts.select("first.*", "of.*").join(shared.select("anchor"), "anchor")
                 .groupBy(F.coalesce("id", F.lit(-1)).alias("key"), "text_hash").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("stretches")))
    windows = written(docs.withColumn("key", F.coalesce("id", F.lit(-1))).join(contested.hint("shuffle_hash"), ["key", "text_hash"])
                      .select("id", "text_hash", "text", "stretches").mapInArrow(_windows, "id long, text_hash long, start int, anchor long, window long"), "windows")
    earliest = windows.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    again = (windows.join(earliest, ["anchor", "window"]).filter(place > F.col("first"))
             .select("id", "text_hash", "start", (F.col("start") + WINDOW).alias("end")))
    removed = (later.unionByName(again).distinct().groupBy(F.coalesce("id", F.lit(-1)).alias("key"), "text_hash")
               .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return (docs.withColumn("key", F.coalesce("id", F.lit(-1))).join(removed.hint("shuffle_hash"), ["key", "text_hash"], "left")
            .select("id", "text", "starts", "ends").mapInArrow(_rest, "id long, n_words long, n_removed long, kept_sha256 string")
            .withColumnRenamed("id", id_col))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages removed from all documents of a folder."""
    return without_repeats(read_corpus(spark, folder))
