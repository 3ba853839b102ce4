"""Activity over time: creation years, active years, commits, authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.functions.text import author_identity, mentions_fix, utc, utc_month, utc_year
from codetrail.operators import navigation as nav
from codetrail.plans.sql_parts import MAIN_FILES, MAIN_HISTORY, utc_month as sql_month, utc_year as sql_year
from codetrail.sources.history import History

FIX_SQL = "(contains(message, 'fix') OR contains(message, 'Fix') OR contains(message, 'FIX'))"


def projects_created_per_year(spark: SparkSession, source) -> DataFrame:
    """Repositories per year of their earliest main-branch commit."""
    history = nav.main_history(History.of(spark, source))
    first = history.groupBy("repository_id").agg(F.min(utc_year("committer_date")).alias("year"))
    return first.groupBy("year").agg(F.count(F.lit(1)).alias("repositories"))


PROJECTS_CREATED_PER_YEAR_SQL = "WITH " + MAIN_HISTORY + f"""
SELECT year, count(*) AS repositories FROM (
  SELECT repository_id, min({sql_year('committer_date')}) AS year
  FROM main_history GROUP BY repository_id) GROUP BY year"""


def _language_repositories(h: History, language: str) -> DataFrame:
    return nav.language_repositories(nav.main_files(h), language)


def lang_projects_active_in_year(spark: SparkSession, source, language: str = "Java",
                                 year: int = 2015) -> DataFrame:
    """Repositories with a main commit in ``year`` and a main file in ``language``."""
    h = History.of(spark, source)
    active = (nav.main_history(h).filter(utc_year("committer_date") == year)
              .select("repository_id").distinct())
    return (active.join(_language_repositories(h, language), "repository_id", "left_semi")
            .select("repository_id", F.lit(year).cast("int").alias("year")))


LANG_PROJECTS_ACTIVE_IN_YEAR_SQL = "WITH " + MAIN_FILES + f"""
SELECT DISTINCT repository_id, 2015 AS year FROM main_history
WHERE {sql_year('committer_date')} = 2015
  AND repository_id IN (SELECT repository_id FROM main_files WHERE lang = 'Java')"""


def year_most_lang_projects(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Per year, language repositories with main commits in it; most first."""
    h = History.of(spark, source)
    years = (nav.main_history(h)
             .join(_language_repositories(h, language), "repository_id", "left_semi")
             .select("repository_id", utc_year("committer_date").alias("year"))
             .distinct())
    return (years.groupBy("year").agg(F.count(F.lit(1)).alias("repositories"))
            .orderBy(F.desc("repositories"), F.asc("year")))


YEAR_MOST_LANG_PROJECTS_SQL = "WITH " + MAIN_FILES + f"""
SELECT {sql_year('committer_date')} AS year, count(DISTINCT repository_id) AS repositories
FROM main_history
WHERE repository_id IN (SELECT repository_id FROM main_files WHERE lang = 'Java')
GROUP BY 1 ORDER BY repositories DESC, year"""


def commits_in_lang_projects(spark: SparkSession, source, language: str = "Shell") -> DataFrame:
    """Main commits with a tree, per repository whose main history had a ``language`` file.

    One pass over the history's tree entries: per commit a flag "has a file in
    the language", then per repository the number of commits and whether any
    flag is set.
    """
    h = History.of(spark, source)
    keys = nav.main_history(h).select("repository_id", F.col("hash").alias("commit_hash"))
    entries = h.tree_entries.join(keys, ["repository_id", "commit_hash"], "left_semi")
    per_commit = (entries.groupBy("repository_id", "commit_hash")
                  .agg(F.max(F.coalesce(F.col("lang") == language, F.lit(False))).alias("__has")))
    return (per_commit.groupBy("repository_id")
            .agg(F.count(F.lit(1)).alias("commits"), F.max("__has").alias("__has"))
            .filter("__has").drop("__has"))


def commits_in_lang_projects_total(spark: SparkSession, source, language: str = "Shell") -> DataFrame:
    """Sum of commits over all rows of :func:`commits_in_lang_projects`, 0 when empty."""
    rows = commits_in_lang_projects(spark, source, language)
    return rows.agg(F.coalesce(F.sum("commits"), F.lit(0)).cast("long").alias("commits"))


COMMITS_IN_LANG_PROJECTS_SQL = "WITH " + MAIN_HISTORY + """,
hist_files AS (
  SELECT t.* FROM tree_entries t
  WHERE (t.repository_id, t.commit_hash) IN (SELECT (repository_id, hash) FROM main_history))
SELECT repository_id, count(DISTINCT commit_hash) AS commits FROM hist_files
GROUP BY repository_id HAVING bool_or(coalesce(lang = 'Shell', false))"""


def fix_commits_touching_lang(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Latest main commits mentioning fix whose hash has a ``language`` file in main history."""
    h = History.of(spark, source)
    history = nav.main_history(h)
    keys = history.select("repository_id", F.col("hash").alias("commit_hash"))
    lang_hashes = (h.tree_entries.filter(F.col("lang") == language)
                   .join(keys, ["repository_id", "commit_hash"], "left_semi")
                   .select(F.col("commit_hash").alias("hash")))
    candidates = history.filter((F.col("index") == 0) & mentions_fix("message"))
    return (nav.distinct_commits(candidates.join(lang_hashes, "hash", "left_semi"))
            .select("repository_id", "hash", "message"))


FIX_COMMITS_TOUCHING_LANG_SQL = "WITH " + MAIN_HISTORY + f"""
SELECT DISTINCT repository_id, hash, message FROM main_history
WHERE "index" = 0 AND {FIX_SQL}
  AND hash IN (SELECT t.commit_hash FROM tree_entries t JOIN main_history m
               ON t.repository_id = m.repository_id AND t.commit_hash = m.hash
               WHERE t.lang = 'Java')"""


def committers_per_project(spark: SparkSession, source, by: str = "author_name") -> DataFrame:
    """Distinct author names (or another person column, ``by``) per repository
    over main history, largest first.  Names compare exactly."""
    history = nav.main_history(History.of(spark, source))
    return (history.groupBy("repository_id")
            .agg(F.count_distinct(by).alias("committers"))
            .orderBy(F.desc("committers"), F.asc("repository_id")))


COMMITTERS_PER_PROJECT_SQL = "WITH " + MAIN_HISTORY + """
SELECT repository_id, count(DISTINCT author_name) AS committers FROM main_history
GROUP BY repository_id ORDER BY committers DESC, repository_id"""


def lang_project_commits_by_year(spark: SparkSession, source, language: str = "Java") -> DataFrame:
    """Latest main commits per language repository and year, long form."""
    h = History.of(spark, source)
    latest = nav.main_history(h).filter(F.col("index") == 0)
    return (latest.join(_language_repositories(h, language), "repository_id", "left_semi")
            .groupBy("repository_id", utc_year("committer_date").alias("year"))
            .agg(F.count_distinct("hash").alias("commits")))


LANG_PROJECT_COMMITS_BY_YEAR_SQL = "WITH " + MAIN_FILES + f"""
SELECT repository_id, {sql_year('committer_date')} AS year, count(DISTINCT hash) AS commits
FROM main_history WHERE "index" = 0
  AND repository_id IN (SELECT repository_id FROM main_files WHERE lang = 'Java')
GROUP BY 1, 2"""


def commits_per_committer_month(spark: SparkSession, source, year: int = 2017) -> DataFrame:
    """Commits per repository, committer e-mail and month of ``year``, each hash once.

    A hash seen in several repositories or references is attributed to its
    row with the smallest (repository_id, reference_name).
    """
    h = History.of(spark, source)
    rows = h.commits.join(nav.known_repositories(h), "repository_id", "left_semi")
    first = F.min(F.struct("repository_id", "reference_name", "committer_email", "committer_date"))
    per_hash = rows.groupBy("hash").agg(first.alias("c")).select("c.*")
    return (per_hash.filter(utc_year("committer_date") == year)
            .groupBy("repository_id", "committer_email", utc_month("committer_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("commits")))


COMMITS_PER_COMMITTER_MONTH_SQL = f"""
WITH per_hash AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY repository_id, reference_name) AS rn
    FROM commits WHERE repository_id IN (SELECT repository_id FROM repositories)) WHERE rn = 1)
SELECT repository_id, committer_email, {sql_month('committer_date')} AS month, count(*) AS commits
FROM per_hash WHERE {sql_year('committer_date')} = 2017 GROUP BY 1, 2, 3"""


def _distinct_repo_commits(commits: DataFrame, *cols) -> DataFrame:
    """One row per (repository_id, hash) carrying the smallest tuple of ``cols``."""
    pick = F.min(F.struct(*cols)).alias("c")
    return commits.groupBy("repository_id", "hash").agg(pick).select("repository_id", "hash", "c.*")


def commits_per_month(spark: SparkSession, source) -> DataFrame:
    """Commits, repositories and authors per calendar month over all references."""
    h = History.of(spark, source)
    c = _distinct_repo_commits(
        h.commits.select("repository_id", "hash", "committer_date",
                         author_identity("author_email").alias("author")),
        "committer_date", "author")
    return (c.groupBy(utc_year("committer_date").alias("year"), utc_month("committer_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.count_distinct("repository_id").alias("repositories"),
                 F.count_distinct("author").alias("authors")))


COMMITS_PER_MONTH_SQL = f"""
WITH c AS (
  SELECT repository_id, hash, min(committer_date) AS committer_date,
         min(lower(trim(author_email))) AS author
  FROM commits GROUP BY repository_id, hash)
SELECT {sql_year('committer_date')} AS year, {sql_month('committer_date')} AS month,
       count(*) AS commits, count(DISTINCT repository_id) AS repositories,
       count(DISTINCT author) AS authors
FROM c GROUP BY 1, 2"""


def author_activity(spark: SparkSession, source) -> DataFrame:
    """Per author identity: first and last authored commit, commits, repositories."""
    h = History.of(spark, source)
    c = h.commits.select("repository_id", "hash", "author_date",
                         author_identity("author_email").alias("author"))
    return (c.groupBy("author")
            .agg(F.min("author_date").alias("first_commit"),
                 F.max("author_date").alias("last_commit"),
                 F.count_distinct("hash").alias("commits"),
                 F.count_distinct("repository_id").alias("repositories")))


AUTHOR_ACTIVITY_SQL = """
SELECT lower(trim(author_email)) AS author, min(author_date) AS first_commit,
       max(author_date) AS last_commit, count(DISTINCT hash) AS commits,
       count(DISTINCT repository_id) AS repositories
FROM commits GROUP BY 1"""


def author_tenure_per_project(spark: SparkSession, source) -> DataFrame:
    """How long each author has been active in each repository: first and last
    main-branch commit, and the days between their UTC dates."""
    history = nav.main_history(History.of(spark, source))
    return (history.groupBy("repository_id", author_identity("author_email").alias("author"))
            .agg(F.min("committer_date").alias("first_commit"), F.max("committer_date").alias("last_commit"))
            .withColumn("days", F.date_diff(F.to_date(utc("last_commit")), F.to_date(utc("first_commit")))))


AUTHOR_TENURE_PER_PROJECT_SQL = "WITH " + MAIN_HISTORY + """
SELECT repository_id, lower(trim(author_email)) AS author,
       min(committer_date) AS first_commit, max(committer_date) AS last_commit,
       CAST(date_diff('day', CAST(min(committer_date) AT TIME ZONE 'UTC' AS DATE),
                      CAST(max(committer_date) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days
FROM main_history GROUP BY 1, 2"""


def _author_commit_counts(h: History) -> DataFrame:
    history = nav.main_history(h).select("repository_id", "hash",
                                         author_identity("author_email").alias("author"))
    return (history.groupBy("repository_id", "author")
            .agg(F.count_distinct("hash").alias("commits")))


def top_authors_per_project(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """The ``k`` authors with most main commits per repository (rank 1 = most)."""
    counts = _author_commit_counts(History.of(spark, source))
    # the window runs over one row per (repository, author), not over commits
    w = Window.partitionBy("repository_id").orderBy(F.desc("commits"), F.asc("author"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


TOP_AUTHORS_PER_PROJECT_SQL = "WITH " + MAIN_HISTORY + """,
counts AS (
  SELECT repository_id, lower(trim(author_email)) AS author, count(DISTINCT hash) AS commits
  FROM main_history GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY repository_id
                                    ORDER BY commits DESC, author) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 3"""


def bus_factor_per_project(spark: SparkSession, source) -> DataFrame:
    """Fewest authors who together wrote at least half of a repository's main commits."""
    h = History.of(spark, source)
    counts = _author_commit_counts(h)
    totals = (nav.main_history(h).groupBy("repository_id")
              .agg(F.count_distinct("hash").alias("commits")))
    w = Window.partitionBy("repository_id").orderBy(F.desc("commits"), F.asc("author"))
    ranked = (counts.withColumn("__m", F.row_number().over(w))
              .withColumn("__cum", F.sum("commits").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .select("repository_id", "__m", "__cum"))
    factor = (ranked.join(totals, "repository_id")
              .filter(2 * F.col("__cum") >= F.col("commits"))
              .groupBy("repository_id").agg(F.min("__m").cast("int").alias("bus_factor")))
    authors = counts.groupBy("repository_id").agg(F.count(F.lit(1)).alias("authors"))
    return totals.join(authors, "repository_id").join(factor, "repository_id", "left") \
        .select("repository_id", "commits", "authors", "bus_factor")


BUS_FACTOR_PER_PROJECT_SQL = "WITH " + MAIN_HISTORY + """,
counts AS (
  SELECT repository_id, lower(trim(author_email)) AS author, count(DISTINCT hash) AS commits
  FROM main_history GROUP BY 1, 2),
totals AS (SELECT repository_id, count(DISTINCT hash) AS commits FROM main_history GROUP BY 1),
ranked AS (
  SELECT repository_id,
         row_number() OVER (PARTITION BY repository_id ORDER BY commits DESC, author) AS m,
         sum(commits) OVER (PARTITION BY repository_id ORDER BY commits DESC, author
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM counts)
SELECT t.repository_id, t.commits, (SELECT count(*) FROM counts c WHERE c.repository_id = t.repository_id) AS authors,
       CAST((SELECT min(m) FROM ranked r WHERE r.repository_id = t.repository_id AND 2 * r.cum >= t.commits) AS INTEGER) AS bus_factor
FROM totals t"""


def fix_commit_share_by_year(spark: SparkSession, source) -> DataFrame:
    """Share of main commits per year whose message mentions fix."""
    history = nav.distinct_commits(nav.main_history(History.of(spark, source)))
    return (history.groupBy(utc_year("committer_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.sum(mentions_fix("message").cast("long")).alias("fixes"))
            .withColumn("share", (F.col("fixes") / F.col("commits")).cast("double")))


FIX_COMMIT_SHARE_BY_YEAR_SQL = "WITH " + MAIN_HISTORY + f""",
d AS (SELECT DISTINCT repository_id, hash, committer_date, message FROM main_history)
SELECT {sql_year('committer_date')} AS year, count(*) AS commits,
       CAST(sum(CASE WHEN coalesce({FIX_SQL}, false) THEN 1 ELSE 0 END) AS BIGINT) AS fixes,
       sum(CASE WHEN coalesce({FIX_SQL}, false) THEN 1 ELSE 0 END) / count(*) AS share
FROM d GROUP BY 1"""


def out_of_order_commits(spark: SparkSession, source) -> DataFrame:
    """Main commits dated strictly earlier than their first parent."""
    history = nav.distinct_commits(nav.main_history(History.of(spark, source)))
    child = history.select("repository_id", "hash", "committer_date",
                           F.get(F.col("parents"), 0).alias("parent_hash"))
    parent = history.select("repository_id", F.col("hash").alias("parent_hash"),
                            F.col("committer_date").alias("parent_date"))
    return (child.join(parent, ["repository_id", "parent_hash"], "inner")
            .filter(F.col("committer_date") < F.col("parent_date"))
            .select("repository_id", "hash", "committer_date", "parent_hash", "parent_date"))


OUT_OF_ORDER_COMMITS_SQL = "WITH " + MAIN_HISTORY + """,
d AS (SELECT DISTINCT repository_id, hash, committer_date, parents[1] AS parent_hash FROM main_history)
SELECT c.repository_id, c.hash, c.committer_date, c.parent_hash, p.committer_date AS parent_date
FROM d c JOIN d p ON c.repository_id = p.repository_id AND c.parent_hash = p.hash
WHERE c.committer_date < p.committer_date"""


def merge_commit_share(spark: SparkSession, source) -> DataFrame:
    """Per repository, main-branch commits, merge commits (two or more parents)
    and the share of merges: how much of the history joins branches."""
    history = nav.distinct_commits(nav.main_history(History.of(spark, source)))
    return (history.groupBy("repository_id")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.sum((F.size("parents") >= 2).cast("long")).alias("merges"))
            .withColumn("share", (F.col("merges") / F.col("commits")).cast("double")))


MERGE_COMMIT_SHARE_SQL = "WITH " + MAIN_HISTORY + """,
d AS (SELECT DISTINCT repository_id, hash, len(parents) AS n_parents FROM main_history)
SELECT repository_id, count(*) AS commits,
       CAST(sum(CASE WHEN n_parents >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS merges,
       sum(CASE WHEN n_parents >= 2 THEN 1 ELSE 0 END) / count(*) AS share
FROM d GROUP BY repository_id"""


def approx_distinct_authors_per_year(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author identities per year.

    With a relative standard deviation of 1% an estimate is off by more than
    5% only at five standard deviations.
    """
    h = History.of(spark, source)
    return (h.commits.groupBy(utc_year("committer_date").alias("year"))
            .agg(F.approx_count_distinct(author_identity("author_email"), rsd).alias("authors")))
