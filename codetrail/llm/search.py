"""Ranked search for many items at once, pipelined over term owners.

Documents lie in blocks, and every block keeps for each term the documents that
hold it.  The terms of the items are dealt to owners by how rare they are.  A
bundle of items visits a block's owners one after another, rarest terms first,
and carries for each item the scores that documents have so far.  As soon as the
terms still to come can't lift a document into the block's best any more, its
score is dropped; only the best of every block meet in the final selection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.llm.texts import TERMS, read_corpus, recoded, slices, split_words, written

#: A term belongs to the first owner whose share of all documents it doesn't exceed.
OWNERS = (0.002, 0.05, 1.0)
#: Items that travel together.
BUNDLE = 1_000
#: One occurrence adds less than this many times the weight of its term.
MOST = 1_000_000

#: Stands for a block itself among its terms.
BLOCK = ""
_BUNDLE = ("block long, bundle int, item long, text_hash long, terms array<string>, weights array<long>, owners array<int>, "
           "docs array<long>, scores array<long>, open boolean")


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block a row with its document ids and their numbers of terms, and
    for each of its terms the places of the documents that hold it."""
    block = TaskContext.get().partitionId() << 32
    lists = lambda values, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))
    for batch in slices(batches):
        words = split_words(recoded(batch.column(1), TERMS))
        pairs, counts = np.unique(words.index.astype(np.int64) * batch.num_rows + np.repeat(np.arange(batch.num_rows), words.counts), return_counts=True)
        term, place = np.divmod(pairs, batch.num_rows)
        ends, whole = np.searchsorted(term, np.arange(len(words.distinct) + 1)), [0, batch.num_rows]
        for terms, docs, times in (([BLOCK], lists(batch.column(0), whole), lists(words.counts, whole)),
                                   (words.distinct.cast(pa.string()), lists(place, ends), lists(counts, ends))):
            yield pa.record_batch([pa.array(np.full(len(terms), block)), pa.array(terms, pa.string()), docs, times],
                                  names=["block", "term", "docs", "times"])
        block += 1


def _visit(owner: int, n_docs: int, n_terms: int, top: int):
    """Let a bundle visit one owner: add what the owner's terms contribute."""
    def run(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        lengths = postings.loc[postings["term"] == BLOCK, "times"].iloc[0]
        length = np.array([25 + 75 * int(n) * n_docs // n_terms for n in lengths], np.int64)
        gains = {term: (docs, 1_000_000_000 * times // (1000 * times + 8 * length[docs]))
                 for term, docs, times in zip(postings["term"], postings["docs"], postings["times"]) if term != BLOCK}
        docs, scores, still_open = [], [], []
        for row in bundle.itertuples():
            total = np.zeros(len(length), np.int64)
            total[row.docs] = row.scores
            for term, weight in zip(row.terms[row.owners == owner], row.weights[row.owners == owner]):
                if term in gains:
                    at, gain = gains[term]
                    total[at] += weight * gain
            if not row.open:
                dropped = np.ones(len(length), bool)
                dropped[row.docs] = False
                total[dropped] = 0
            rest = int(row.weights[row.owners > owner].sum()) * MOST
            best = np.partition(total, -top)[-top] if len(total) > top else 0
            keep = np.flatnonzero((total > 0) & (total + rest >= best))
            docs.append(keep)
            scores.append(total[keep])
            # while the terms to come are worth as much as the best, any document may still enter
            still_open.append(bool(row.open and rest >= best))
        return bundle.assign(docs=docs, scores=scores, open=still_open)
    return run


def _items(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = F.regexp_extract_all(F.translate(text_col, upper, upper.lower()), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    return (items.filter(F.col(text_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("item"), F.xxhash64(text_col).alias("text_hash"), terms.alias("terms")).distinct())


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents for every item, by a score in whole numbers.

    Terms are runs of ASCII letters (A to Z lower-cased), digits and characters
    outside ASCII.  With N documents that have terms, L terms in all and df
    documents holding a term, its weight is floor(1000 * ln((2N + 2) / (2df + 1)));
    tf occurrences in a document of n terms add weight * (10^9 tf div (1000 tf + 8m)),
    m being 25 + (75 n N div L), for every time the term stands in the item.

    Columns item_id, rank (from 1), doc_id and score; equal scores are ranked by
    doc_id.  Only scores above 0 count.  Null and empty texts have no terms.
    Repeated documents are ranked each; repeated items count once, and items that
    share an id but not their text are ranked each by itself.
    """
    queries = _items(items, item_col, item_text_col)
    wanted = queries.select(F.explode(F.array_append("terms", BLOCK)).alias("term")).distinct()
    postings = written(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                       .mapInArrow(_postings, "block long, term string, docs array<long>, times array<long>")
                       .join(wanted, "term", "left_semi"), "postings")
    blocks = postings.filter(F.col("term") == BLOCK)
    n_docs, n_terms = blocks.agg(F.sum(F.size(F.filter("times", lambda n: n > 0))),
                                 F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_terms = n_docs or 0, n_terms or 1
    share = F.col("df") / max(n_docs, 1)
    owner = F.coalesce(*(F.when(share <= most, i) for i, most in enumerate(OWNERS)))
    terms = written(postings.filter(F.col("term") != BLOCK).groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
                    .select("term", owner.alias("owner"), F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")), "terms")
    bundles = -(-queries.count() // BUNDLE) or 1
    weighed = (queries.select("item", "text_hash", F.explode("terms").alias("term")).join(terms, "term")
               .groupBy("item", "text_hash").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("t"))
               .select(F.pmod("text_hash", F.lit(bundles)).cast("int").alias("bundle"), "item", "text_hash",
                       F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.owner").alias("owners")))
    visits = F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle")
    none = F.array().cast("array<long>")
    carried = (blocks.select("block", visits).join(weighed, "bundle")
               .select("block", "bundle", "item", "text_hash", "terms", "weights", "owners", none.alias("docs"), none.alias("scores"), F.lit(True).alias("open")))
    for i in range(len(OWNERS)):
        owned = postings.join(terms.filter(F.col("owner") == i), "term", "left_semi").unionByName(blocks.withColumn("docs", none))
        owned = owned.select("block", visits, "term", "docs", "times").toDF("at", "visitor", "term", "docs", "times")
        carried = (carried.groupBy("block", "bundle").cogroup(owned.groupBy("at", "visitor"))
                   .applyInPandas(_visit(i, n_docs, n_terms, top), _BUNDLE))
    found = (carried.select("block", "item", "text_hash", F.explode(F.arrays_zip("docs", "scores")).alias("d"))
             .join(blocks.select("block", F.col("docs").alias("ids")), "block")
             .select("item", "text_hash", F.get("ids", F.col("d.docs").cast("int")).alias(id_col), F.col("d.scores").alias("score")))
    rank = F.row_number().over(Window.partitionBy("item", "text_hash").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select(F.col("item").alias(item_col), "rank", id_col, "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of a folder that fit each of its benchmark items best."""
    return best_documents(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
