"""Removing long byte strings that occur more than once anywhere in the corpus.

A window is a string of 400 bytes.  Its anchor is its smallest 32-byte gram by
hash; a count-min sketch says which anchors may be repeated, and only windows
with such an anchor go on.  Neighbouring windows with one anchor form a stretch.

Equal stretches are settled as a whole.  Others that share an anchor are
suffix-sorted (see :mod:`codetrail.llm.suffixes`), aligned at the anchor.  The end
of the longest match never moves back when a suffix starts later, so most of a
stretch is decided by sorting at a few places, found by bisection.

A text that stands in much of the corpus gives one anchor to very many stretches.
Their windows are dealt by the longer string that neighbours have in common, so
that no task sorts more than a bounded group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.llm.bits import bit_table, member
from codetrail.llm.sketches import maybe_repeated, repeated_anchors, sliding
from codetrail.llm.suffixes import Suffixes
from codetrail.llm.texts import mixed, read_corpus, slices, utf8_rows, written

WINDOW, GRAM = 400, 32
PLACES = WINDOW - GRAM + 1
#: Stretches that are sorted together.
BUCKET = 8_000
#: Different stretches of one anchor that are sorted as they are.
GROUP = 2_000
#: Neighbouring windows that stay together when a larger group is dealt, once more if that doesn't suffice.
WIDTHS = (48, 8, 1)

_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 31) - 1)


def grams(text: bytes) -> np.ndarray:
    """Hash of every 32 bytes in a row, by doubling."""
    hashes, width = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
    return mixed(hashes)


def anchor_places(hashes: np.ndarray) -> np.ndarray:
    """For every window, where its anchor is (the first one of equals)."""
    placed = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding(np.minimum, placed, PLACES) & _LOW).astype(np.int64)


def _anchors_of(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in utf8_rows(texts.fill_null("")):
        if len(text) >= WINDOW:
            hashes = grams(text)
            places = anchor_places(hashes)
            yield hashes[places[np.concatenate([[True], places[1:] != places[:-1]])]]


def _find(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        for batch in slices(batches, 500):
            rows = []
            for id_, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8_rows(batch.column(2).fill_null(""))):
                if len(text) < WINDOW:
                    continue
                hashes = grams(text)
                places = anchor_places(hashes)
                cut = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
                anchor = hashes[places[cut]]
                n = np.diff([*cut, len(places)])
                for k in np.flatnonzero(maybe_repeated(broadcast.value, anchor)):
                    start = int(cut[k])
                    content = text[start:start + int(n[k]) + WINDOW - 1]
                    rows.append((id_, text_hash, start, int(places[start]) - start, int(anchor[k].view(np.int64)),
                                 xxhash.xxh3_128_digest(content), content))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["id", "text_hash", "start", "place", "anchor", "key", "content"])
    return run


def repeated_windows(texts: list[bytes], place: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which windows of each stretch occur in another one with its anchor.

    ``place`` is where the anchor starts in a stretch.  Row i, column q of the
    result is the window that begins ``PLACES - 1 - q`` bytes before the anchor.
    """
    order = np.argsort(anchor, kind="stable")
    group = np.searchsorted(anchor[order], anchor[order])
    suffixes = Suffixes([texts[i] for i in order])
    begin, end = suffixes.begin[:-1], suffixes.begin[1:]
    origin = begin + place[order] - (PLACES - 1)  # where column 0 would start
    lasts = end - WINDOW - origin
    firsts = begin - origin
    reach = np.full((len(order), PLACES), -1, np.int64)  # end of the longest match, in columns
    result = np.zeros((len(order), PLACES), bool)

    def look(column: int, rows: np.ndarray) -> None:
        rows = rows[reach[rows, column] < 0]
        if not len(rows):
            return
        wanted = np.zeros(len(order), bool)
        wanted[group[rows]] = True
        members = np.flatnonzero(wanted[group] & (origin + column >= begin) & (origin + column < end))
        best, partner = suffixes.longest_match(origin[members] + column, end[members], group[members])
        for k in np.flatnonzero(best >= WINDOW):  # verify what the hashes say
            a, b, n = origin[members[k]] + column, origin[members[partner[k]]] + column, best[k]
            if not np.array_equal(suffixes.buffer[a:a + n], suffixes.buffer[b:b + n]):
                raise ValueError("two different strings share a polynomial hash")
        reach[rows, column] = column
        reach[members, column] = column + best

    todo = [(0, PLACES - 1, np.arange(len(order)))]
    while todo:
        low, high, rows = todo.pop()
        look(low, rows)
        look(high, rows)
        all_of = reach[rows, low] >= high + WINDOW
        for k in rows[all_of]:
            result[k, low:high + 1] = True
        for column in (low, high):
            result[rows, column] |= reach[rows, column] >= column + WINDOW
        # a match of a window in between would reach past low + WINDOW at ``high`` too
        rows = rows[~all_of & (reach[rows, high] > low + WINDOW) & (firsts[rows] < high) & (lasts[rows] > low)]
        if high - low > 1 and len(rows):
            middle = (low + high) // 2
            todo += [(low, middle, rows), (middle, high, rows)]
    unsorted = np.empty_like(result)
    unsorted[order] = result
    return unsorted


def _compare(stretches: pd.DataFrame) -> pd.DataFrame:
    found = repeated_windows(stretches["content"].tolist(), stretches["place"].to_numpy(np.int64), stretches["anchor"].to_numpy())
    edges = np.diff(found.astype(np.int8), axis=1, prepend=0, append=0)
    (row, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    at = stretches.iloc[row]
    origin = (at["start"] + at["place"]).to_numpy() - (PLACES - 1)
    ranges = pd.DataFrame({"id": at["id"].array, "text_hash": at["text_hash"].array, "start": origin + start, "end": origin + stop - 1 + WINDOW})
    return ranges[(at["times"] == 1).to_numpy()]


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its removed ranges of bytes."""
    for batch in slices(batches, 500):
        rows = []
        for text, starts, ends in zip(utf8_rows(batch.column(1).fill_null("")), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            kept, at, spans = hashlib.sha256(), 0, 0
            removed, until = 0, -1
            for start, end in sorted(zip(starts or (), ends or ())):
                if start > until:
                    spans += 1
                    kept.update(text[at:start])
                    until = start
                removed += max(0, end - until)
                at = until = max(until, end)
            kept.update(text[at:])
            rows.append((len(text), removed, spans, kept.hexdigest()))
        yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                              names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def split_stretches(stretches: DataFrame, width: int) -> DataFrame:
    """Stretches cut into pieces of up to ``width`` windows that stand at the same distances from the anchor.

    All windows of such a piece contain the same ``WINDOW - width + 1`` bytes.
    The piece's new anchor is the hash of these bytes with their place, so equal
    windows still share an anchor.
    """
    origin = F.col("place") - (PLACES - 1)  # where column 0 would start, see repeated_windows
    first, last = -origin, F.length("content") - WINDOW - origin
    part = F.explode(F.sequence(F.floor(first / width).cast("int"), F.floor(last / width).cast("int")))
    low, high = F.greatest(first, F.col("part") * width), F.least(last, F.col("part") * width + (width - 1))
    common = F.col("content").substr(origin + F.col("part") * width + width, F.lit(WINDOW - width + 1))
    return (stretches.select("*", part.alias("part")).select(
        "id", "text_hash", (F.col("start") + origin + low).alias("start"), (F.col("place") - origin - low).alias("place"),
        F.xxhash64("anchor", "part", common).alias("anchor"), F.col("content").substr(origin + low + 1, high - low + WINDOW).alias("content"), "times")
        .withColumn("key", F.unhex(F.sha2("content", 256))))


def _contents(found: DataFrame, spot: Column, kinds: DataFrame) -> DataFrame:
    """One stretch of each kind, the one at the spot that its ``code`` names, with the columns of the kind.

    Contents are long and most are never compared: others are left out where they are read.
    """
    kinds = written(kinds, "shared_kinds")
    table = bit_table(kinds.select("code"))

    @F.pandas_udf("boolean")
    def wanted(codes: pd.Series) -> pd.Series:
        return pd.Series(member(table.value, codes.to_numpy(np.int64).view(np.uint64)))

    return (found.drop("times", "anchor").withColumn("code", spot).filter(wanted("code"))
            .join(kinds, ["key", "code"]).dropDuplicates(["key"]))


def repeated_ranges(found: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """Ranges of bytes (id, text_hash, start, end) covered by windows that occur in another stretch.

    ``found`` has one row per stretch; those with ``times`` above 1 are only
    there to be compared with.
    """
    spot = F.xxhash64("id", "text_hash", "start")
    kinds = written(found.groupBy("key").agg(F.sum("times").alias("times"), F.first("anchor").alias("anchor"), F.min(spot).alias("code")), "kinds")
    whole = (found.filter("times = 1").select("id", "text_hash", "start", "key", F.length("content").alias("n"))
             .join(kinds.filter("times > 1").select("key"), "key")
             .select("id", "text_hash", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("n")).cast("long").alias("end")))
    shared = written(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.min("times").alias("least"))
                     .filter("contents > 1 and least = 1").select("anchor", "contents"), "anchors")
    large = F.col("contents") > (GROUP if widths else float("inf"))
    compared = written(_contents(found, spot, kinds.join(shared, "anchor")), "contents")
    buckets = max(8, kinds.count() // BUCKET)
    parts = (compared.filter(~large).withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
             .withColumn("id", F.col("id").cast("string"))  # pandas has no null integers
             .groupBy("bucket").applyInPandas(_compare, "id string, text_hash long, start long, end long")
             .withColumn("id", F.col("id").cast("long")))
    ranges = whole.unionByName(parts)
    crowded = compared.filter(large)
    if crowded.isEmpty():
        return ranges
    pieces = written(split_stretches(crowded, widths[0]), "pieces")
    return ranges.unionByName(repeated_ranges(pieces, widths[1:]))


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte inside a 400-byte string that also starts elsewhere.

    All occurrences go, the first as well; strings are judged on the input and
    don't cross documents.  One row per input row: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept_sha256.  Null texts are empty.  Rows
    that repeat an id are documents of their own, so a text of 400 bytes or more
    that occurs twice vanishes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    table = repeated_anchors(docs.select("text"), _anchors_of, docs.count())
    found = written(docs.mapInArrow(_find(table), "id long, text_hash long, start int, place int, anchor long, key binary, content binary"), "stretches")
    removed = (repeated_ranges(found.withColumn("times", F.lit(1))).distinct().groupBy(F.coalesce("id", F.lit(-1)).alias("key"), "text_hash")
               .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return (docs.withColumn("key", F.coalesce("id", F.lit(-1))).join(removed.hint("shuffle_hash"), ["key", "text_hash"], "left")
            .select("id", "text", "starts", "ends")
            .mapInArrow(_rest, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col))


def document_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated byte strings removed from all documents of a folder."""
    return without_repeated_bytes(read_corpus(spark, folder))
