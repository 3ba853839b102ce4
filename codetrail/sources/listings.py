"""Stored listings of main-branch files: refreshed from a later crawl, or kept as
stretches of history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail import session
from codetrail.operators import navigation as nav
from codetrail.session import run_dir
from codetrail.sources.history import History, read_snapshot

LISTING = ["repository_id", "path", "blob_id", "lang"]


def listing_changes(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """Differences between a stored listing and a later one, path by path.

    Repositories that the later listing lacks give no rows.  A differing language
    alone is no change.
    """
    stored = stored.join(listed.select("repository_id").distinct(), "repository_id", "left_semi")
    old, new = (df.select("repository_id", "path", F.col("blob_id").alias(name)) for df, name in ((stored, "old_blob_id"), (listed, "new_blob_id")))
    change = F.when(F.col("old_blob_id").isNull(), "added").when(F.col("new_blob_id").isNull(), "deleted").otherwise("modified")
    return (old.join(new, ["repository_id", "path"], "full").filter(~F.col("old_blob_id").eqNullSafe(F.col("new_blob_id")))
            .select("repository_id", "path", change.alias("change"), "old_blob_id", "new_blob_id"))


def refreshed_listing(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """``listed`` for the repositories it has, ``stored`` for all others."""
    return listed.select(*LISTING).unionByName(stored.join(listed.select("repository_id"), "repository_id", "left_anti").select(*LISTING))


def refresh_main_files(spark: SparkSession, source, listed: DataFrame | None = None, stored: DataFrame | None = None,
                       out: str | None = None) -> DataFrame:
    """Bring a listing of main-branch files up to date and return what changed.

    ``stored`` is the listing so far (by default the files of each latest
    main-branch commit), ``listed`` a later crawl (by default ``snapshot_files``
    in the folder ``source``).  Written under ``out``: ``files``, the refreshed
    listing; ``to_fetch``, the ids of its contents that ``blobs`` lacks; and
    ``changes``.  Refreshing the result with the same crawl changes nothing.
    """
    out = out or run_dir(spark, "main_files_refresh")
    h = History.of(spark, source)
    stored = session.stored(nav.main_files(h, url_only=False).select(*LISTING), "main_files") if stored is None else stored
    once = lambda df: df.groupBy("repository_id", "path").agg(F.min(F.struct("blob_id", "lang")).alias("e")).select("repository_id", "path", "e.*")
    listed = session.stored(once(read_snapshot(spark, source) if listed is None else listed), "listed_files")
    refreshed_listing(stored, listed).write.parquet(f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    files.select("blob_id").distinct().join(h.blobs.select("blob_id"), "blob_id", "left_anti").write.parquet(f"{out}/to_fetch")
    changes = listing_changes(stored, listed)
    changes.write.parquet(f"{out}/changes")
    return spark.read.schema(changes.schema).parquet(f"{out}/changes")


def stretches(trees: DataFrame) -> DataFrame:
    """Longest stretches of consecutive commits in which a path kept its content and language.

    ``trees`` has repository_id, number (of the commit), path, blob_id and lang.
    """
    same = Window.partitionBy("repository_id", "path", "blob_id", "lang").orderBy("number")
    # within a stretch, the number grows as fast as the count of its rows
    return (trees.withColumn("start", F.col("number") - F.row_number().over(same))
            .groupBy("repository_id", "path", "blob_id", "lang", "start").agg(F.min("number").alias("first_commit"), F.max("number").alias("last_commit"))
            .select("repository_id", "path", "first_commit", "last_commit", "blob_id", "lang"))


def tree_of(timeline: DataFrame, commits: DataFrame) -> DataFrame:
    """The files of ``commits`` (repository_id, hash, number), restored from a timeline."""
    at = F.col("number").between(F.col("first_commit"), F.col("last_commit"))
    return timeline.join(commits, "repository_id").filter(at).select("repository_id", F.col("hash").alias("commit_hash"), "path", "blob_id", "lang")


def file_timeline(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Store main-branch history as one row per stretch in which a file stayed the same.

    Written under ``out``: ``timeline``, and ``commits`` with the number of each
    commit (1 is the oldest).  :func:`tree_of` restores any commit's files.
    """
    out = out or run_dir(spark, "file_timeline")
    h = History.of(spark, source)
    oldest_first = Window.partitionBy("repository_id").orderBy(F.desc("index"), "hash")
    main = h.commits.filter(F.col("reference_name") == nav.MAIN_BRANCH)
    (nav.distinct_commits(main).select("repository_id", "hash", F.row_number().over(oldest_first).alias("number"))
     .write.parquet(f"{out}/commits"))
    commits = spark.read.parquet(f"{out}/commits")
    timeline = stretches(nav.files_at(h, commits.withColumnRenamed("hash", "commit_hash")))
    timeline.write.parquet(f"{out}/timeline")
    return spark.read.schema(timeline.schema).parquet(f"{out}/timeline")
