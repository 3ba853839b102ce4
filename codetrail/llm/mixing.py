"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets the exponential key -ln(u) / weight of Efraimidis and
Spirakis, with u from a hash of the document and the weight from its quality.
A source whose target exceeds its size is first taken whole, as often as it
fits; the rest comes from the documents with the smallest keys, up to the
remaining word budget.

No source is sorted as a whole.  Keys fall into equal slices of the unit
interval, slices are summed and added up in order, and only the one slice in
which a source's budget runs out is sorted.  What comes out is one cutoff key
per source, so decisions need no join by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.llm.texts import read_corpus, written

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SLICE_DOCS = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """Share of words among words and markup symbols; 1 for a clean or empty text."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>!]")), F.lit(0))
    return F.when(size > 0, size / (size + symbols)).otherwise(1.0)


def sampling_key(doc_id: Column, text: Column, weight: Column, seed: int) -> Column:
    u = (F.xxhash64(F.lit(seed), doc_id, text).bitwiseAND((1 << 53) - 1) + 0.5) / float(1 << 53)
    return -F.ln(u) / weight


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Share the total size among the rows of ``sizes`` (source, source_size) by weight.

    Weights go round in order of the source's code points, null last.  A target
    stops at ``most_epochs`` times its source; the excess goes to the others by
    weight.  Sorted by cap per weight, capped sources come first, so the common
    level is found by two running sums over the sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
            .withColumn("cap", F.lit(float(most_epochs)) * F.col("source_size"))
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("place", F.row_number().over(by_cap))
            .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("ratio"), F.col("place"))).over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def source_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """What to take of each source, from rows of source, size and key.

    Per source: source_size, target, ``epochs`` to take whole, and ``cutoff``:
    documents whose key is not above it are taken once more (null: none).
    """
    slices = max(100, sized.count() // SLICE_DOCS)
    sliced = sized.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices))
    summed = written(sliced.groupBy("source", "slice").agg(F.sum("size").alias("size")), "slices")
    targets = source_targets(summed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    plan = written(targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                      .otherwise(0).cast("int"))
                   .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")

    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    ends = summed.withColumn("end", F.sum("size").over(in_order)).withColumnRenamed("source", "of")
    last = (ends.join(plan, ends["of"].eqNullSafe(plan["source"]))
            .filter((F.col("end") >= F.col("rest")) & (F.col("rest") > 0))
            .groupBy("of").agg(F.min_by(F.struct("slice", (F.col("end") - F.col("size")).alias("start"), "rest"), "slice").alias("last"))
            .select("of", "last.*"))
    # a document is in if its middle lies within the budget: the nearest total that whole documents give
    running = Window.partitionBy("source").orderBy("key")
    cutoffs = (sliced.join(last.withColumnRenamed("slice", "last_slice"),
                           sliced["source"].eqNullSafe(F.col("of")) & (F.col("slice") == F.col("last_slice")))
               .withColumn("end", F.col("start") + F.sum("size").over(running))
               .filter(F.col("end") - F.col("size") / 2 <= F.col("rest"))
               .groupBy("of").agg(F.max("key").alias("within")))
    # with no document of the last slice, all slices before it are in
    bounds = last.join(cutoffs.withColumnRenamed("of", "_of"), F.col("of").eqNullSafe(F.col("_of")), "left").select(
        "of", F.coalesce("within", -F.log1p(-F.col("slice") / F.lit(float(slices)))).alias("cutoff"))
    return written(plan.join(bounds, plan["source"].eqNullSafe(F.col("of")), "left")
                   .select("source", "source_size", "target", "epochs", "cutoff"), "plan")


def times_taken() -> Column:
    return F.col("epochs") + F.coalesce(F.col("key") <= F.col("cutoff"), F.lit(False)).cast("int")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, *keep: Column) -> DataFrame:
    text, size = F.col(text_col), F.col("size")
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"), F.col(source_col).alias("source"), *keep)
            .withColumn("size", word_count(F.col("text")))
            .withColumn("key", sampling_key(F.col("id"), F.col("text"), quality_weight(F.col("text"), size), seed))
            .drop("text"))


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """How many words of each document the mixture takes.

    One row per input row: doc_id, size (words), source_size, target (words of
    its source), taken (words, repeats counted) and times.  Null texts have no
    words.  A null source is a source like others, last in order.  Rows that
    repeat id and text share one key and are taken alike.  Reruns agree.
    """
    sized = written(_sized(docs, id_col, text_col, source_col, seed), "sizes")
    plan = source_plan(sized, weights, most_epochs).withColumnRenamed("source", "of")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * times_taken()).alias("taken"), times_taken().alias("times")))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """The mixture itself: rows of ``docs``, each as often as it is taken.

    A document without words adds nothing to a budget and stays once.
    """
    plan = source_plan(written(_sized(docs, id_col, text_col, source_col, seed), "sizes"), weights, most_epochs)
    rows = _sized(docs, id_col, text_col, source_col, seed, F.struct("*").alias("row"))
    times = F.when(F.col("size") > 0, times_taken()).otherwise(1)
    return (rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("row", F.explode(F.array_repeat(F.lit(0), times)).alias("copy")).select("row.*"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a folder."""
    return mixture(read_corpus(spark, folder))
