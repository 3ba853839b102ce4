"""Questions about references: HEAD, branches, tags and what they point at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.functions.text import author_identity
from codetrail.operators import navigation as nav
from codetrail.sources.history import History

COMMIT_COLUMNS = ["repository_id", "hash", "index", "message", "author_name",
                  "committer_email", "committer_date"]


def head_latest_commits(spark: SparkSession, source) -> DataFrame:
    """The newest commit of the HEAD reference of every repository that has one."""
    h = History.of(spark, source)
    has_head = nav.named_references(h, nav.HEAD).select("repository_id")
    tips = (nav.head_commits(h).filter(F.col("index") == 0)
            .join(has_head, "repository_id", "left_semi"))
    pick = F.min(F.struct("hash", "message", "author_name", "committer_email", "committer_date"))
    return (tips.groupBy("repository_id").agg(pick.alias("c"))
            .select("repository_id", "c.hash", "c.message", "c.author_name",
                    "c.committer_email", "c.committer_date"))


HEAD_LATEST_COMMITS_SQL = """
SELECT repository_id, min(hash) AS hash, min(message) AS message, min(author_name) AS author_name,
       min(committer_email) AS committer_email, min(committer_date) AS committer_date
FROM commits WHERE reference_name = 'HEAD' AND "index" = 0
  AND repository_id IN (SELECT repository_id FROM repositories)
  AND repository_id IN (SELECT repository_id FROM refs WHERE name = 'HEAD')
GROUP BY repository_id"""


def commits_from_head(spark: SparkSession, source) -> DataFrame:
    """All commits of the HEAD reference of every listed repository."""
    return nav.head_commits(History.of(spark, source)).select(*COMMIT_COLUMNS)


COMMITS_FROM_HEAD_SQL = """
SELECT DISTINCT repository_id, hash, "index", message, author_name, committer_email, committer_date
FROM commits WHERE reference_name = 'HEAD'
  AND repository_id IN (SELECT repository_id FROM repositories)"""


def head_commits_by_index(spark: SparkSession, source, max_index: int = 4) -> DataFrame:
    """The newest HEAD commits (index at most ``max_index``) of every listed repository."""
    h = History.of(spark, source)
    return (nav.head_commits(h).filter(F.col("index") <= max_index).select(*COMMIT_COLUMNS))


HEAD_COMMITS_BY_INDEX_SQL = COMMITS_FROM_HEAD_SQL + ' AND "index" <= 4'


def commits_with_many_refs(spark: SparkSession, source, min_refs: int = 1) -> DataFrame:
    """Commits that more than ``min_refs`` references of the same repository point to."""
    refs = nav.references(History.of(spark, source))
    return (refs.groupBy("repository_id", "hash")
            .agg(F.count_distinct("name").alias("names"))
            .filter(F.col("names") > min_refs))


COMMITS_WITH_MANY_REFS_SQL = """
SELECT repository_id, hash, count(DISTINCT name) AS names FROM refs
WHERE repository_id IN (SELECT repository_id FROM repositories)
GROUP BY 1, 2 HAVING count(DISTINCT name) > 1"""


def head_master_divergence(spark: SparkSession, source) -> DataFrame:
    """Repositories whose HEAD is missing or points elsewhere than the main branch."""
    refs = nav.references(History.of(spark, source))
    main = (refs.filter(F.col("name") == nav.MAIN_BRANCH)
            .groupBy("repository_id").agg(F.min("hash").alias("master_hash")))
    head = (refs.filter(F.col("name") == nav.HEAD)
            .groupBy("repository_id").agg(F.min("hash").alias("head_hash")))
    return (main.join(head, "repository_id", "left")
            .filter(F.col("head_hash").isNull() | (F.col("head_hash") != F.col("master_hash")))
            .select("repository_id", "head_hash", "master_hash"))


HEAD_MASTER_DIVERGENCE_SQL = """
WITH r AS (SELECT * FROM refs WHERE repository_id IN (SELECT repository_id FROM repositories)),
m AS (SELECT repository_id, min(hash) AS master_hash FROM r WHERE name = 'refs/heads/master' GROUP BY 1),
h AS (SELECT repository_id, min(hash) AS head_hash FROM r WHERE name = 'HEAD' GROUP BY 1)
SELECT m.repository_id, h.head_hash, m.master_hash FROM m LEFT JOIN h USING (repository_id)
WHERE h.head_hash IS NULL OR h.head_hash <> m.master_hash"""


def stale_branches(spark: SparkSession, source, days: int = 365) -> DataFrame:
    """Branches whose newest commit is more than ``days`` older than their repository's newest."""
    h = History.of(spark, source)
    branches = h.refs.filter(F.col("name").startswith("refs/heads/")).select("repository_id", "name")
    tips = (h.commits.filter(F.col("index") == 0)
            .groupBy("repository_id", F.col("reference_name").alias("name"))
            .agg(F.max("committer_date").alias("tip_date")))
    last = h.commits.groupBy("repository_id").agg(F.max("committer_date").alias("repo_last"))
    seconds = F.unix_micros("repo_last") - F.unix_micros("tip_date")
    return (branches.join(tips, ["repository_id", "name"]).join(last, "repository_id")
            .filter(seconds > F.lit(days * 86400 * 1_000_000))
            .withColumn("age_days", F.floor(seconds / F.lit(86400 * 1_000_000)).cast("int"))
            .select("repository_id", "name", "tip_date", "repo_last", "age_days"))


STALE_BRANCHES_SQL = """
WITH tips AS (SELECT repository_id, reference_name AS name, max(committer_date) AS tip_date
              FROM commits WHERE "index" = 0 GROUP BY 1, 2),
last AS (SELECT repository_id, max(committer_date) AS repo_last FROM commits GROUP BY 1),
b AS (SELECT DISTINCT repository_id, name FROM refs WHERE starts_with(name, 'refs/heads/'))
SELECT b.repository_id, b.name, t.tip_date, l.repo_last,
       CAST(floor((epoch_us(l.repo_last) - epoch_us(t.tip_date)) / 86400000000) AS INTEGER) AS age_days
FROM b JOIN tips t USING (repository_id, name) JOIN last l USING (repository_id)
WHERE epoch_us(l.repo_last) - epoch_us(t.tip_date) > 365 * 86400000000"""


def release_tags_per_project(spark: SparkSession, source, prefix: str = "refs/tags/") -> DataFrame:
    """Release cadence per repository with tags.

    A tag's date is the committer date of the commit it points at.  Columns:
    tags (all tags), dated_tags (tags whose commit is known), first and last
    tag date, and the mean number of days between consecutive dated tags,
    which is their span over the number of gaps (null below two dated tags).
    """
    h = History.of(spark, source)
    tags = (h.refs.filter(F.col("name").startswith(prefix))
            .dropDuplicates(["repository_id", "name"]).select("repository_id", "name", "hash"))
    # only commits that some tag points at are grouped, not the whole history
    dates = (h.commits.join(tags.select("repository_id", "hash"), ["repository_id", "hash"], "left_semi")
             .groupBy("repository_id", "hash").agg(F.min("committer_date").alias("tag_date")))
    per_repo = (tags.join(dates, ["repository_id", "hash"], "left")
                .groupBy("repository_id")
                .agg(F.count(F.lit(1)).alias("tags"), F.count("tag_date").alias("dated_tags"),
                     F.min("tag_date").alias("first_tag_date"), F.max("tag_date").alias("last_tag_date")))
    span_days = (F.unix_micros("last_tag_date") - F.unix_micros("first_tag_date")) / F.lit(86400 * 1_000_000)
    return per_repo.withColumn(
        "mean_days_between",
        F.when(F.col("dated_tags") >= 2, span_days / (F.col("dated_tags") - 1)).cast("double"))


RELEASE_TAGS_PER_PROJECT_SQL = """
WITH tags AS (SELECT DISTINCT repository_id, name, hash FROM refs WHERE starts_with(name, 'refs/tags/')),
dates AS (SELECT repository_id, hash, min(committer_date) AS tag_date FROM commits GROUP BY 1, 2),
t AS (SELECT tags.repository_id, d.tag_date FROM tags LEFT JOIN dates d USING (repository_id, hash))
SELECT repository_id, count(*) AS tags, count(tag_date) AS dated_tags,
       min(tag_date) AS first_tag_date, max(tag_date) AS last_tag_date,
       CASE WHEN count(tag_date) >= 2
            THEN (epoch_us(max(tag_date)) - epoch_us(min(tag_date))) / 86400000000.0 / (count(tag_date) - 1)
       END AS mean_days_between
FROM t GROUP BY 1"""


def repository_summary(spark: SparkSession, source) -> DataFrame:
    """One overview row per listed repository."""
    h = History.of(spark, source)
    repos = h.repositories.groupBy("repository_id").agg(F.min("is_fork").alias("is_fork"))
    refs = h.refs.groupBy("repository_id").agg(F.count(F.lit(1)).alias("refs"))
    history = nav.main_history(h, url_only=False)
    commits = (history.groupBy("repository_id")
               .agg(F.count_distinct("hash").alias("commits"),
                    F.count_distinct(author_identity("author_email")).alias("authors"),
                    F.max("committer_date").alias("last_commit")))
    files = nav.main_files(h, url_only=False)
    # one pass over the files gives both their number and the main language
    per_lang = files.groupBy("repository_id", "lang").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("lang").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("lang"))))
    languages = (per_lang.groupBy("repository_id").agg(F.sum("n").alias("files"), best.alias("best"))
                 .select("repository_id", "files", F.col("best.lang").alias("main_lang")))
    zero = F.lit(0).cast("long")
    return (repos.join(refs, "repository_id", "left").join(commits, "repository_id", "left")
            .join(languages, "repository_id", "left")
            .select("repository_id", "is_fork",
                    F.coalesce("refs", zero).alias("refs"),
                    F.coalesce("commits", zero).alias("commits"),
                    F.coalesce("authors", zero).alias("authors"),
                    "last_commit",
                    F.coalesce("files", zero).alias("files"),
                    "main_lang"))


REPOSITORY_SUMMARY_SQL = """
WITH repos AS (SELECT repository_id, bool_and(is_fork) AS is_fork FROM repositories GROUP BY 1),
r AS (SELECT repository_id, count(*) AS refs FROM refs GROUP BY 1),
m AS (SELECT * FROM commits WHERE reference_name = 'refs/heads/master'
        AND repository_id IN (SELECT repository_id FROM repositories)),
c AS (SELECT repository_id, count(DISTINCT hash) AS commits,
             count(DISTINCT lower(trim(author_email))) AS authors, max(committer_date) AS last_commit
      FROM m GROUP BY 1),
latest AS (SELECT repository_id, min(hash) AS commit_hash FROM m WHERE "index" = 0 GROUP BY 1),
f AS (SELECT t.* FROM tree_entries t JOIN latest l
      ON t.repository_id = l.repository_id AND t.commit_hash = l.commit_hash),
nf AS (SELECT repository_id, count(*) AS files FROM f GROUP BY 1),
pl AS (SELECT repository_id, lang, count(*) AS n FROM f WHERE lang IS NOT NULL GROUP BY 1, 2),
ml AS (SELECT repository_id, first(lang ORDER BY n DESC, lang) AS main_lang FROM pl GROUP BY 1)
SELECT repos.repository_id, repos.is_fork, coalesce(r.refs, 0) AS refs, coalesce(c.commits, 0) AS commits,
       coalesce(c.authors, 0) AS authors, c.last_commit, coalesce(nf.files, 0) AS files, ml.main_lang
FROM repos LEFT JOIN r USING (repository_id) LEFT JOIN c USING (repository_id)
LEFT JOIN nf USING (repository_id) LEFT JOIN ml USING (repository_id)"""
