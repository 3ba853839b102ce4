"""Questions about lines of code: churn, ownership, and null checks added by fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.functions.text import as_text, author_identity, mentions_fix, packed, unpacked, utc
from codetrail.operators import navigation as nav
from codetrail.operators.changes import line_changes, numbered_lines, path_changes, with_first_parent
from codetrail.session import stored
from codetrail.sources.history import History


def line_churn_per_month(spark: SparkSession, source) -> DataFrame:
    """Lines added to and deleted from each repository's main branch per month.

    A commit is compared with its first parent.  Lines of a file compare as a
    bag: moving them changes nothing.  Months without commits give no row.
    """
    h = History.of(spark, source)
    commits = with_first_parent(nav.distinct_commits(nav.main_history(h)))
    month = F.trunc(F.to_date(utc("committer_date")), "month")
    changes = stored(path_changes(h, commits).select(
        "repository_id", "hash", *(F.coalesce(c, F.lit("")).alias(c) for c in ("old_blob_id", "new_blob_id"))), "changed_contents")
    sizes = line_changes(h, changes).select("old_blob_id", "new_blob_id", F.size("gained").alias("added"), F.size("lost").alias("deleted"))
    churn = changes.join(sizes, ["old_blob_id", "new_blob_id"]).groupBy("repository_id", "hash").agg(F.sum("added").alias("added"), F.sum("deleted").alias("deleted"))
    return (commits.select("repository_id", "hash", month.alias("month")).join(churn, ["repository_id", "hash"], "left")
            .groupBy("repository_id", "month")
            .agg(F.count(F.lit(1)).alias("commits"), *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("added", "deleted"))))


def main_positions(h: History) -> DataFrame:
    """Main-branch commits with their position: 0 for the newest, then 1, 2, ... without gaps."""
    order = Window.partitionBy("repository_id").orderBy("index", "hash")
    return nav.distinct_commits(nav.main_history(h)).withColumn("position", F.row_number().over(order) - 1)


def line_origins(h: History) -> DataFrame:
    """Lines of the latest main files by the commit that brought them in.

    Rows with repository_id, path, position and lines, their number: going back from the
    newest commit, the last one before a commit whose file at that path is
    missing or lacks a line of this text.  Lines of white space don't count.

    Only the contents at both sides of a change are compared: a text that is in
    one version and not in the next older one has its first gap there.
    """
    commits = main_positions(h)
    # repeated entries meet where the window needs them, so they are moved once
    entries = h.tree_entries.select("repository_id", packed("commit_hash").alias("hash"), "path", packed("blob_id").alias("blob_id"), "lang")
    trees = (entries.join(commits.select("repository_id", packed("hash").alias("hash"), "position", "index"), ["repository_id", "hash"])
             .drop("hash").repartition("repository_id", "path").distinct())
    by_path = Window.partitionBy("repository_id", "path").orderBy("position")
    # from the newest commit on, up to the first without the path
    versions = stored(trees.withColumn("seen", F.row_number().over(by_path) - 1).withColumn("newer", F.lag("blob_id").over(by_path))
                      .filter(F.col("seen") == F.col("position"))
                      .select("repository_id", "path", "position", "index", *(unpacked(F.col(c)).alias(c) for c in ("blob_id", "newer"))), "versions")
    latest = versions.filter((F.col("position") == 0) & (F.col("index") == 0)).select("repository_id", "path", "blob_id")
    oldest = versions.groupBy("repository_id", "path").agg(F.max("position").alias("oldest"))
    steps = versions.filter(F.col("newer") != F.col("blob_id")).select(
        "repository_id", "path", "position", F.col("blob_id").alias("old_blob_id"), F.col("newer").alias("new_blob_id"))
    split = lambda line: (F.regexp_extract(line, r"^\d+", 0), F.expr("substring(line, instr(line, ' ') + 1)"))
    copy, text = split("line")
    gaps = (steps.join(line_changes(h, steps), ["old_blob_id", "new_blob_id"])
            .select("repository_id", "path", F.col("position").alias("gap"), F.explode("gained").alias("line")).filter(copy == "1")
            .select("repository_id", "path", text.alias("text"), "gap"))
    lines = (latest.join(oldest, ["repository_id", "path"]).join(numbered_lines(h, latest), "blob_id")
             .select("repository_id", "path", "oldest", F.explode("lines").alias("line"))
             .select("repository_id", "path", text.alias("text"), "oldest", F.lit(1).alias("n")).filter(F.col("text").rlike(r"\S")))
    # a file's lines stay together, so its name is hardly moved with each of them
    return (lines.unionByName(gaps, allowMissingColumns=True).repartition("repository_id", "path").groupBy("repository_id", "path", "text")
            .agg(F.sum("n").alias("lines"), (F.coalesce(F.min("gap") - 1, F.max("oldest"))).alias("position")).filter("lines > 0")
            .select("repository_id", "path", "position", "lines"))


def line_ownership_per_project(spark: SparkSession, source) -> DataFrame:
    """Lines of the latest main files per author who brought them in, and their
    share of the repository's lines."""
    h = History.of(spark, source)
    owners = main_positions(h).select("repository_id", "position", author_identity("author_email").alias("author"))
    lines = (line_origins(h).groupBy("repository_id", "position").agg(F.sum("lines").alias("n"))
             .join(owners, ["repository_id", "position"]).groupBy("repository_id", "author").agg(F.sum("n").alias("lines")))
    return lines.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("repository_id")))


def null_checks(content: str) -> F.Column:
    """Comparisons with ``null`` in a text: the operators == and != next to the word."""
    word, blank = r"(?<![\w$])null(?![\w$])", r"[ \t\r\n]*"
    before = F.regexp_count(as_text(content), F.lit(rf"[=!]=(?={blank}{word})"))
    return before + F.regexp_count(as_text(content), F.lit(rf"{word}{blank}[=!]=(?!{blank}{word})"))


def fixes_adding_null_checks(spark: SparkSession, source) -> DataFrame:
    """Per repository, main-branch commits that mention a fix, and how many of
    them added null checks to a Java file."""
    h = History.of(spark, source)
    fixes = with_first_parent(nav.distinct_commits(nav.main_history(h)).filter(mentions_fix("message")))
    changes = path_changes(h, fixes).filter("new_blob_id is not null")
    java = h.tree_entries.filter("lang = 'Java'").select("repository_id", F.col("commit_hash").alias("hash"), "path")
    changes = changes.join(java, ["repository_id", "hash", "path"], "left_semi")
    used = changes.select(F.explode(F.array("old_blob_id", "new_blob_id")).alias("blob_id"))
    checks = h.blobs.join(used, "blob_id", "left_semi").select("blob_id", null_checks("content").alias("n"))
    for side in ("old", "new"):
        changes = changes.join(checks.toDF(f"{side}_blob_id", side), f"{side}_blob_id", "left")
    adding = changes.filter(F.coalesce("new", F.lit(0)) > F.coalesce("old", F.lit(0))).select("repository_id", "hash").distinct()
    return (fixes.select("repository_id", "hash").join(adding.withColumn("adds", F.lit(1)), ["repository_id", "hash"], "left")
            .groupBy("repository_id").agg(F.count(F.lit(1)).alias("fixes"), F.count("adds").alias("adding")))
