"""Exact copies of documents, found by exchanging compressed fingerprints.

1. Every task fingerprints its documents and writes, per owner of a range of
   fingerprints, the sorted distinct fingerprints as a Golomb code.
2. Owners read only these codes and answer each with a bitmap: which of its
   fingerprints occur elsewhere too.
3. Only documents marked in a bitmap (suspects) are shuffled.  Their texts are
   compared byte by byte; each task sends one text per distinct content, so a
   group that holds a third of all rows costs one text per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.llm.golomb import decode, encode
from codetrail.llm.texts import SPACE, read_corpus, slices, utf8_rows, written

#: Fingerprints per owner, and documents per code, at most about so many.
OWNER_SIZE = 1_000_000
BLOCK_SIZE = 250_000
#: Bits of a fingerprint beyond log2 of the number of documents: about one in
#: 2**10 unique documents becomes a suspect by chance.
SPARE_BITS = 10

_DOC = pa.struct([("id", pa.int64()), ("n_chars", pa.int64()), ("sha", pa.binary()),
                  ("row", pa.int64()), ("slot", pa.int32())])
_BLOCK = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("code", pa.binary()),
                    ("twice", pa.list_(pa.int64())), ("docs", pa.list_(_DOC))])
_BLOCK_DDL = ("block long, owner int, code binary, twice array<long>, "
              "docs array<struct<id:long,n_chars:long,sha:binary,row:long,slot:int>>")


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Booleans as 64-bit words, lowest bit first."""
    padded = np.zeros(-(-len(bits) // 64) * 64, bool)
    padded[:len(bits)] = bits
    return np.packbits(padded, bitorder="little").view("<i8")


def _fingerprints(bits: int, owners: int):
    def blocks(block: int, ids: list, chars: list, shas: list, first_row: int) -> pa.RecordBatch:
        prints = np.frombuffer(b"".join(s[:8] for s in shas), ">u8") >> np.uint64(64 - bits)
        order = np.argsort(prints, kind="stable")
        distinct, slot, count = np.unique(prints[order], return_inverse=True, return_counts=True)
        owner = (distinct * np.uint64(owners)) >> np.uint64(bits)
        firsts = np.searchsorted(owner, np.arange(owners + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(firsts))
        starts = np.searchsorted(slot, firsts[used])
        docs = pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()).take(pa.array(order)), pa.array(chars, pa.int64()).take(pa.array(order)),
             pa.array(shas, pa.binary()).take(pa.array(order)), pa.array(order + first_row),
             pa.array((slot - firsts[owner[slot].astype(np.int64)]).astype(np.int32))], fields=list(_DOC))
        parts = [slice(firsts[o], firsts[o + 1]) for o in used]
        return pa.record_batch([
            pa.array(np.full(len(used), block)), pa.array(used.astype(np.int32)),
            pa.array([encode(distinct[p]) for p in parts], pa.binary()),
            pa.array([_bitmap(count[p] > 1) for p in parts], pa.list_(pa.int64())),
            pa.ListArray.from_arrays(pa.array([*starts, len(ids)], pa.int32()), docs)], schema=_BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 36
        ids, chars, shas = [], [], []
        for batch in slices(batches):
            texts = batch.column(1).fill_null("")
            ids += batch.column(0).to_pylist()
            chars += pc.utf8_length(texts).to_pylist()
            shas += [hashlib.sha256(t.translate(None, SPACE)).digest() for t in utf8_rows(texts)]
            if len(ids) >= BLOCK_SIZE:
                yield blocks(block, ids, chars, shas, block)
                block, ids, chars, shas = block + len(ids), [], [], []
        if ids:
            yield blocks(block, ids, chars, shas, block)
    return run


def _answer(codes: pd.DataFrame) -> pd.DataFrame:
    """An owner's reply to every block: a bitmap of fingerprints that are not alone."""
    parts = [decode(c) for c in codes["code"]]
    _, where, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(count[where] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"block": codes["block"], "owner": codes["owner"],
                         "shared": [_bitmap(s) for s in shared]})


def _one_text_per_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalised texts by their SHA-256; equal bytes within a task are sent once."""
    seen: dict[bytes, bytes] = {}
    size = 0

    def flush() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.binary())],
                               names=["sha", "content"])
    for batch in slices(batches):
        for text in utf8_rows(batch.column(0).fill_null("")):
            content = text.translate(None, SPACE)
            sha = hashlib.sha256(content).digest()
            if seen.setdefault(sha, content) != content:
                raise ValueError("two different texts share a SHA-256")
            size += len(content)
            if size > 64_000_000:
                yield flush()
                seen, size = {}, 0
    if seen:
        yield flush()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    One row per input row: doc_id, keep_id, group_size, kept, text_sha256.  Of
    a group the row with the most code points stays, then the smallest id (a
    null id comes last).  Null texts count as empty, and empty texts are copies
    of each other.  Rows that repeat an id are documents of their own: exactly
    one row of every group has ``kept``.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = docs.count()
    bits = min(56, max(16, total.bit_length() + SPARE_BITS))
    owners = max(8, -(-total // OWNER_SIZE))
    blocks = written(docs.mapInArrow(_fingerprints(bits, owners), _BLOCK_DDL), "fingerprints")
    answers = (blocks.select("block", "owner", "code").groupBy("owner")
               .applyInPandas(_answer, "block long, owner int, shared array<long>"))

    def marked(bitmap: str):
        word = F.get(bitmap, (F.col("doc.slot") / 64).cast("int"))
        return F.getbit(word, F.col("doc.slot") % 64) == 1

    rows = written(blocks.drop("code").join(answers, ["block", "owner"])
                   .select("shared", "twice", F.explode("docs").alias("doc"))
                   .select("doc.id", "doc.n_chars", "doc.sha", "doc.row",
                           (marked("shared") | marked("twice")).alias("suspect")), "suspects")
    suspects = rows.filter("suspect").drop("suspect")
    # rows with a null id can't be found again by id: they are all read
    wanted = suspects.select(F.coalesce("id", F.lit(-1)).alias("key")).distinct()
    texts = (docs.select(F.coalesce("id", F.lit(-1)).alias("key"), "text")
             .join(wanted.hint("shuffle_hash"), "key", "left_semi").select("text"))
    verified = (texts.mapInArrow(_one_text_per_content, "sha binary, content binary")
                .groupBy("sha").agg((F.min("content") == F.max("content")).alias("equal"))
                .select("sha", F.when(F.col("equal"), True)
                        .otherwise(F.raise_error(F.lit("two different texts share a SHA-256"))).alias("equal")))
    best = F.struct(F.col("n_chars"), F.col("id").isNotNull(), -F.col("id"), -F.col("row"))
    groups = (suspects.groupBy("sha")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max_by(F.struct("id", "row"), best).alias("keep"))
              .join(verified, "sha"))
    found = (suspects.join(groups, "sha").filter("equal")
             .select("id", F.col("keep.id").alias("keep_id"), "group_size",
                     (F.col("row") == F.col("keep.row")).alias("kept"), "sha"))
    alone = rows.filter("not suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                              F.lit(True).alias("kept"), "sha")
    return found.unionByName(alone).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                           F.lower(F.hex("sha")).alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    found = written(exact_copies(docs, id_col, text_col), "copies").withColumnRenamed(id_col, "of")
    by_id = found.groupBy("of").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("kept").cast("int")).alias("kept"))
    rows = (docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .join(by_id.filter("kept > 0"), F.col("id").eqNullSafe(F.col("of"))).drop("of", "kept"))
    # an id that several rows share doesn't tell which of them stays: their contents do
    content = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)
    longest = Window.partitionBy("id", "content").orderBy(F.length("text").desc_nulls_last())
    shared = (rows.filter("rows > 1").withColumn("content", content).withColumn("place", F.row_number().over(longest))
              .filter("place = 1")
              .join(found.filter("kept"), F.col("id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("text_sha256")), "left_semi"))
    return rows.filter("rows = 1").select("row.*").unionByName(shared.select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a folder."""
    return exact_copies(read_corpus(spark, folder))
