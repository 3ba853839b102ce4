"""Language labels from file names: a lookup learnt from labelled files.

The lookup maps an exact lower-cased file name (``pom.xml``, ``build.gradle``,
``makefile``) or else an extension to the label most files with that name or
extension carry.  It is derived from the labelled tree entries by Spark, one
row per name or extension seen, and applied with an equi-join (broadcast by
adaptive execution when it is small enough, shuffled otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_name(path: str = "path"):
    return F.lower(F.regexp_extract(path, r"[^/]*$", 0))


def extension(path: str = "path"):
    return F.regexp_extract(file_name(path), r"\.([^.]+)$", 1)


def _most_common(labelled: DataFrame, key, out: str, min_share: float) -> DataFrame:
    counts = (labelled.groupBy(key.alias(out), "lang").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy(out).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("lang"))).alias("best"),
        F.sum("n").alias("total"))
    return (best.filter((-F.col("best.neg")) >= F.lit(min_share) * F.col("total"))
            .select(out, F.col("best.lang").alias("lang")))


def learn_lookup(files: DataFrame, min_share: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """(by_name, by_extension) lookup tables from files with a language label.

    A name or extension enters the table only when one label covers at
    least ``min_share`` of its files; ties go to the smallest label.
    """
    labelled = files.filter(F.col("lang").isNotNull()).select("path", "lang")
    by_name = _most_common(labelled, file_name(), "name", min_share)
    by_ext = _most_common(labelled.filter(extension() != ""), extension(), "ext", min_share)
    return by_name, by_ext


def classify_languages(files: DataFrame, by_name: DataFrame, by_ext: DataFrame,
                       out: str = "predicted_lang") -> DataFrame:
    """Add ``out``: the label of the file's exact name, else of its extension, else null."""
    keyed = files.withColumn("__name", file_name()).withColumn("__ext", extension())
    names = by_name.select(F.col("name").alias("__name"), F.col("lang").alias("__by_name"))
    exts = by_ext.select(F.col("ext").alias("__ext"), F.col("lang").alias("__by_ext"))
    return (keyed.join(names, "__name", "left").join(exts, "__ext", "left")
            .withColumn(out, F.coalesce("__by_name", "__by_ext"))
            .drop("__name", "__ext", "__by_name", "__by_ext"))
