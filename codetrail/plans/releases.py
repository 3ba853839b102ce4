"""Release notes in numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.functions.text import author_identity, mentions_fix
from codetrail.operators.changes import path_changes
from codetrail.sources.history import History


def releases(refs: DataFrame) -> DataFrame:
    """Version tags (``refs/tags/v1.2.10``) with the tag before each: (repository_id,
    name, hash, previous_name, previous_hash), null and an empty string for the first.  Versions are ordered by their
    numbers, ``v1.2`` before ``v1.2.0``, and equal ones by name."""
    number = r"[0-9]+"
    # whole numbers of any length: without leading zeros, the longer one is greater
    parts = F.transform(F.regexp_extract_all("name", F.lit(number), F.lit(0)), lambda n: F.regexp_replace(n, "^0+(?=.)", ""))
    order = Window.partitionBy("repository_id").orderBy(F.transform(parts, lambda n: F.struct(F.length(n), n)), "name")
    return (refs.filter(F.col("name").rlike(rf"^refs/tags/v{number}(\.{number})*\z")).groupBy("repository_id", "name").agg(F.min("hash").alias("hash"))
            .select("repository_id", "name", "hash", F.lag("name").over(order).alias("previous_name"), F.coalesce(F.lag("hash").over(order), F.lit("")).alias("previous_hash")))


def changes_between_releases(spark: SparkSession, source) -> DataFrame:
    """For each version tag: new commits since the version before it, their authors
    and fixes, and the files added, deleted and modified."""
    h = History.of(spark, source)
    tags = releases(h.refs)
    listed = h.commits.withColumnRenamed("reference_name", "name")
    before = tags.filter("previous_name is not null").select("repository_id", F.col("previous_name").alias("name"), F.col("name").alias("next"))
    known = listed.join(before, ["repository_id", "name"]).select("repository_id", F.col("next").alias("name"), "hash")
    new = (listed.select("repository_id", "name", "hash", "author_email", "message").join(tags, ["repository_id", "name"], "left_semi")
           .dropDuplicates(["repository_id", "name", "hash"]).join(known, ["repository_id", "name", "hash"], "left_anti")
           .groupBy("repository_id", "name")
           .agg(F.count(F.lit(1)).alias("commits"), F.count_distinct(author_identity("author_email")).alias("authors"), F.count_if(mentions_fix("message")).alias("fixes")))
    # tags may share a commit, so trees are compared once per pair of commits
    trees, pair = tags.select("repository_id", "hash", "previous_hash").distinct(), ["hash", "previous_hash"]
    counted = lambda test: F.count_if(F.expr(test))
    files = (path_changes(h, trees, pair, "previous_hash").groupBy("repository_id", *pair)
             .agg(counted("old_blob_id is null").alias("added"), counted("new_blob_id is null").alias("deleted"),
                  counted("old_blob_id != new_blob_id").alias("modified")))
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("commits", "authors", "fixes", "added", "deleted", "modified")]
    return (tags.join(files, ["repository_id", *pair], "left").join(new, ["repository_id", "name"], "left")
            .select("repository_id", "name", "previous_name", *numbers))
