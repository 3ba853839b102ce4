"""Files that belong together or collide: changed in one commit, or on two branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.operators import navigation as nav
from codetrail.operators.changes import path_changes, with_first_parent
from codetrail.session import stored
from codetrail.sources.history import History

#: Changed paths of one commit that are paired within a task.
GROUP = 1_000


def co_changed_files(spark: SparkSession, source, group: int = GROUP) -> DataFrame:
    """Pairs of files that main-branch commits change together.

    Commits without a parent, or whose first parent has no tree, are imports and
    don't count.  A commit that changes many files has its paths dealt into
    groups of about ``group``; every two groups are paired in a task of their own.
    """
    h = History.of(spark, source)
    commits = with_first_parent(nav.distinct_commits(nav.main_history(h)))
    trees = h.tree_entries.select("repository_id", F.col("commit_hash").alias("parent_hash")).distinct()
    changes = stored(path_changes(h, commits.join(trees, ["repository_id", "parent_hash"], "left_semi")).select("repository_id", "hash", "path"),
                     "changed_paths")
    totals = changes.groupBy("repository_id", "path").agg(F.count(F.lit(1)).alias("changes"))
    groups = changes.groupBy("repository_id", "hash").agg(F.ceil(F.count(F.lit(1)) / group).cast("int").alias("groups"))
    own, other = F.pmod(F.xxhash64("path"), F.col("groups")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    dealt = (changes.join(groups, ["repository_id", "hash"]).select("repository_id", "hash", "path", own.alias("own"), other.alias("other"))
             .select("repository_id", "hash", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "path", "own"))
    meet = ["repository_id", "hash", "low", "high"]
    # two paths of one group meet once, where it is paired with itself
    pairs = (dealt.withColumnsRenamed({"path": "path_a", "own": "own_a"}).join(dealt.withColumnsRenamed({"path": "path_b", "own": "own_b"}), meet)
             .filter((F.col("path_a") < F.col("path_b")) & ((F.col("own_a") != F.col("own_b")) | (F.col("low") == F.col("high")))))
    together = pairs.groupBy("repository_id", "path_a", "path_b").agg(F.count(F.lit(1)).alias("together"))
    for side in "ab":
        together = together.join(totals.toDF("repository_id", f"path_{side}", f"changes_{side}"), ["repository_id", f"path_{side}"])
    return together.select("repository_id", "path_a", "path_b", "together", "changes_a", "changes_b")


def branch_conflicts(spark: SparkSession, source, main: str = nav.MAIN_BRANCH) -> DataFrame:
    """Files that a branch and the main branch changed differently since they parted.

    They parted at the newest commit of the branch that the main branch also
    lists.  A deleted file counts as changed; its content id is null.
    """
    h = History.of(spark, source)
    refs = h.refs.filter(F.col("name").startswith("refs/heads/")).groupBy("repository_id", "name").agg(F.min("hash").alias("tip"))
    mains = refs.filter(F.col("name") == main).select("repository_id", F.col("tip").alias("main_tip"))
    branches = refs.filter(F.col("name") != main).join(mains, "repository_id")
    listed = h.commits.select("repository_id", F.col("reference_name").alias("name"), "hash", "index")
    on_main = listed.filter(F.col("name") == main).select("repository_id", "hash", F.col("index").alias("main_index"))
    bases = (listed.join(branches, ["repository_id", "name"], "left_semi").join(on_main, ["repository_id", "hash"])
             .groupBy("repository_id", "name").agg(F.min(F.struct("index", "main_index", "hash")).alias("b"))
             .select("repository_id", "name", F.col("b.hash").alias("base_hash")))
    # a branch whose tip is the base has changed nothing
    parted = branches.join(bases, ["repository_id", "name"]).filter("tip != base_hash and main_tip != base_hash")
    trees = parted.select("repository_id", "name", "base_hash", F.explode(F.array(
        *(F.struct(F.col(c).alias("commit_hash"), F.lit(side).alias("side")) for c, side in (("base_hash", "base"), ("tip", "branch"), ("main_tip", "main"))))).alias("t"))
    files = (h.tree_entries.select("repository_id", "commit_hash", "path", "blob_id")
             .join(trees.select("repository_id", "name", "base_hash", "t.*"), ["repository_id", "commit_hash"]))
    sides = [F.min(F.when(F.col("side") == side, F.col("blob_id"))).alias(f"{side}_blob_id") for side in ("base", "branch", "main")]
    differ = lambda a, b: ~F.col(f"{a}_blob_id").eqNullSafe(F.col(f"{b}_blob_id"))
    return (files.groupBy("repository_id", "name", "path", "base_hash").agg(*sides)
            .filter(differ("base", "branch") & differ("base", "main") & differ("branch", "main")))
