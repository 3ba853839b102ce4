"""Questions about trees and contents: blobs per commit, changes, churn, sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.functions.text import packed
from codetrail.operators import navigation as nav
from codetrail.plans.sql_parts import MAIN_HISTORY
from codetrail.sources.history import History


def blobs_per_commit(spark: SparkSession, source) -> DataFrame:
    """Distinct blobs in the tree of every main-branch commit of every listed repository."""
    h = History.of(spark, source)
    keys = (nav.main_history(h, url_only=False)
            .select("repository_id", F.col("hash").alias("commit_hash")))
    entries = (h.tree_entries.select("repository_id", "commit_hash", packed("blob_id").alias("blob_id"))
               .join(keys, ["repository_id", "commit_hash"], "left_semi"))
    return (entries.groupBy("repository_id", "commit_hash")
            .agg(F.count_distinct("blob_id").alias("blob_amount")))


BLOBS_PER_COMMIT_SQL = """
SELECT repository_id, commit_hash, count(DISTINCT blob_id) AS blob_amount FROM tree_entries
WHERE (repository_id, commit_hash) IN (
  SELECT (repository_id, hash) FROM commits WHERE reference_name = 'refs/heads/master'
    AND repository_id IN (SELECT repository_id FROM repositories))
GROUP BY 1, 2"""


def last_blobs_non_forks(spark: SparkSession, source) -> DataFrame:
    """Files at the latest main-branch commit of every repository that is not a fork."""
    h = History.of(spark, source)
    non_forks = h.repositories.filter(~F.col("is_fork")).select("repository_id")
    latest = (h.commits.filter((F.col("reference_name") == nav.MAIN_BRANCH) & (F.col("index") == 0))
              .join(non_forks, "repository_id", "left_semi")
              .groupBy("repository_id").agg(F.min("hash").alias("commit_hash")))
    return (nav.files_at_latest(h, latest)
            .select("repository_id", "commit_hash", "path", "blob_id", "lang"))


LAST_BLOBS_NON_FORKS_SQL = """
WITH latest AS (
  SELECT repository_id, min(hash) AS commit_hash FROM commits
  WHERE reference_name = 'refs/heads/master' AND "index" = 0
    AND repository_id IN (SELECT repository_id FROM repositories WHERE NOT is_fork)
  GROUP BY 1)
SELECT t.repository_id, t.commit_hash, t.path, t.blob_id, t.lang
FROM tree_entries t JOIN latest l USING (repository_id, commit_hash)"""


def file_changes_per_commit(spark: SparkSession, source) -> DataFrame:
    """Files added, deleted and modified by every main commit against its first parent.

    Own entries and the first parent's entries, relabelled with the child's
    hash, are put together and aggregated once per path.
    """
    h = History.of(spark, source)
    commits = (nav.distinct_commits(nav.main_history(h))
               .select("repository_id", "hash", F.get(F.col("parents"), 0).alias("parent_hash")))
    entries = h.tree_entries.select("repository_id", "commit_hash", "path", "blob_id")

    def side(of: str, own: bool) -> DataFrame:
        blob = F.struct("blob_id")  # also there when the id is null
        return (entries.join(commits.select("repository_id", "hash", F.col(of).alias("commit_hash")), ["repository_id", "commit_hash"])
                .select("repository_id", "hash", "path", F.when(F.lit(own), blob).alias("own"), F.when(F.lit(not own), blob).alias("parent")))

    paths = (side("hash", True).unionByName(side("parent_hash", False)).groupBy("repository_id", "hash", "path")
             .agg(F.min("own").alias("own"), F.min("parent").alias("parent")))
    counts = paths.groupBy("repository_id", "hash").agg(
        F.count_if(F.col("parent").isNull()).alias("added"), F.count_if(F.col("own").isNull()).alias("deleted"),
        F.count_if(F.col("own.blob_id") != F.col("parent.blob_id")).alias("modified"))
    zero = F.lit(0).cast("long")
    return (commits.select("repository_id", "hash").join(counts, ["repository_id", "hash"], "left")
            .select("repository_id", "hash",
                    F.coalesce("added", zero).alias("added"),
                    F.coalesce("deleted", zero).alias("deleted"),
                    F.coalesce("modified", zero).alias("modified")))


FILE_CHANGES_PER_COMMIT_SQL = "WITH " + MAIN_HISTORY + """,
d AS (SELECT DISTINCT repository_id, hash, parents[1] AS parent_hash FROM main_history),
own AS (SELECT d.repository_id, d.hash, t.path, t.blob_id FROM d JOIN tree_entries t
        ON t.repository_id = d.repository_id AND t.commit_hash = d.hash),
par AS (SELECT d.repository_id, d.hash, t.path, t.blob_id AS parent_blob FROM d JOIN tree_entries t
        ON t.repository_id = d.repository_id AND t.commit_hash = d.parent_hash),
both_ AS (SELECT coalesce(o.repository_id, p.repository_id) AS repository_id,
                 coalesce(o.hash, p.hash) AS hash, o.blob_id, p.parent_blob
          FROM own o FULL OUTER JOIN par p
          ON o.repository_id = p.repository_id AND o.hash = p.hash AND o.path = p.path),
c AS (SELECT repository_id, hash,
             count(*) FILTER (WHERE parent_blob IS NULL) AS added,
             count(*) FILTER (WHERE blob_id IS NULL) AS deleted,
             count(*) FILTER (WHERE blob_id IS NOT NULL AND parent_blob IS NOT NULL
                              AND blob_id <> parent_blob) AS modified
      FROM both_ GROUP BY 1, 2)
SELECT d.repository_id, d.hash, coalesce(c.added, 0) AS added, coalesce(c.deleted, 0) AS deleted,
       coalesce(c.modified, 0) AS modified
FROM d LEFT JOIN c USING (repository_id, hash)"""


def file_churn(spark: SparkSession, source) -> DataFrame:
    """Distinct contents and commits per repository path over main history."""
    h = History.of(spark, source)
    keys = nav.main_history(h).select("repository_id", F.col("hash").alias("commit_hash"))
    entries = h.tree_entries.join(keys, ["repository_id", "commit_hash"], "left_semi")
    return (entries.groupBy("repository_id", "path")
            .agg(F.count_distinct("blob_id").alias("versions"),
                 F.count_distinct("commit_hash").alias("commits")))


FILE_CHURN_SQL = "WITH " + MAIN_HISTORY + """
SELECT repository_id, path, count(DISTINCT blob_id) AS versions, count(DISTINCT commit_hash) AS commits
FROM tree_entries WHERE (repository_id, commit_hash) IN (SELECT (repository_id, hash) FROM main_history)
GROUP BY 1, 2"""


def shared_blobs_across_repos(spark: SparkSession, source) -> DataFrame:
    """File contents present in at least two repositories."""
    h = History.of(spark, source)
    return (h.tree_entries.groupBy("blob_id")
            .agg(F.count_distinct("repository_id").alias("repositories"),
                 F.count_distinct("path").alias("paths"))
            .filter(F.col("repositories") >= 2))


SHARED_BLOBS_ACROSS_REPOS_SQL = """
SELECT blob_id, count(DISTINCT repository_id) AS repositories, count(DISTINCT path) AS paths
FROM tree_entries GROUP BY 1 HAVING count(DISTINCT repository_id) >= 2"""


def fork_shared_commits(spark: SparkSession, source) -> DataFrame:
    """Per fork, commits also present in another repository and its own ones."""
    h = History.of(spark, source)
    pairs = h.commits.select("repository_id", "hash").distinct()
    spread = pairs.groupBy("hash").agg(F.count(F.lit(1)).alias("__repos"))
    forks = h.repositories.filter(F.col("is_fork")).select("repository_id")
    return (pairs.join(forks, "repository_id", "left_semi").join(spread, "hash")
            .groupBy("repository_id")
            .agg(F.count(F.when(F.col("__repos") > 1, 1)).alias("shared"),
                 F.count(F.when(F.col("__repos") == 1, 1)).alias("own")))


FORK_SHARED_COMMITS_SQL = """
WITH pairs AS (SELECT DISTINCT repository_id, hash FROM commits),
spread AS (SELECT hash, count(*) AS n FROM pairs GROUP BY 1)
SELECT p.repository_id, count(*) FILTER (WHERE s.n > 1) AS shared, count(*) FILTER (WHERE s.n = 1) AS own
FROM pairs p JOIN spread s USING (hash)
WHERE p.repository_id IN (SELECT repository_id FROM repositories WHERE is_fork)
GROUP BY 1"""
