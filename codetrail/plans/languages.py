"""Language questions over the files at the latest main-branch commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.functions.build import build_system
from codetrail.functions.text import utc_year as year_of
from codetrail.operators import navigation as nav
from codetrail.plans.sql_parts import MAIN_FILES, MAIN_HISTORY, URL_REPOS, utc_year
from codetrail.sources.history import History, read_snapshot

TEST_FOLDERS = ("test", "tests", "spec", "__tests__")


def most_used_languages(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` languages with the most main files (a blob at two paths counts twice)."""
    files = nav.main_files(History.of(spark, source))
    return (files.filter(F.col("lang").isNotNull())
            .groupBy("lang").agg(F.count(F.lit(1)).alias("files"))
            .orderBy(F.desc("files"), F.asc("lang"))
            .limit(n))


MOST_USED_LANGUAGES_SQL = "WITH " + MAIN_FILES + """
SELECT lang, count(*) AS files FROM main_files WHERE lang IS NOT NULL
GROUP BY lang ORDER BY files DESC, lang LIMIT 10"""


def _languages_per_repository(files: DataFrame) -> DataFrame:
    # collect_set is combined map-side, so a repository with a huge tree
    # still shuffles at most one small set per task
    return (files.filter(F.col("lang").isNotNull())
            .groupBy("repository_id")
            .agg(F.array_sort(F.collect_set("lang")).alias("langs")))


def projects_multi_language(spark: SparkSession, source, min_languages: int = 1) -> DataFrame:
    """Repositories whose main files use more than ``min_languages`` languages."""
    files = nav.main_files(History.of(spark, source))
    return _languages_per_repository(files).filter(F.size("langs") > min_languages)


PROJECTS_MULTI_LANGUAGE_SQL = "WITH " + MAIN_FILES + """
SELECT repository_id, list_sort(list(DISTINCT lang)) AS langs
FROM main_files WHERE lang IS NOT NULL
GROUP BY repository_id HAVING count(DISTINCT lang) > 1"""


def projects_using_language(spark: SparkSession, source, language: str = "Gradle") -> DataFrame:
    """Repositories having a main file in ``language``, with all their languages."""
    files = nav.main_files(History.of(spark, source))
    return (_languages_per_repository(files)
            .filter(F.array_contains("langs", language)))


PROJECTS_USING_LANGUAGE_SQL = "WITH " + MAIN_FILES + """
SELECT repository_id, list_sort(list(DISTINCT lang)) AS langs
FROM main_files WHERE lang IS NOT NULL
GROUP BY repository_id HAVING bool_or(lang = 'Gradle')"""


def java_build_systems(spark: SparkSession, source) -> DataFrame:
    """Number of repositories per build system among main files."""
    files = nav.main_files(History.of(spark, source))
    return (files.select("repository_id", build_system("lang", "path").alias("build_system"))
            .filter(F.col("build_system").isNotNull())
            .groupBy("build_system")
            .agg(F.count_distinct("repository_id").alias("repositories")))


JAVA_BUILD_SYSTEMS_SQL = "WITH " + MAIN_FILES + """,
tagged AS (
  SELECT repository_id, CASE
    WHEN lang = 'Maven POM' THEN 'Apache Maven'
    WHEN lang = 'Ant Build System' THEN 'Apache Ant'
    WHEN lang = 'Gradle' THEN 'Gradle'
    WHEN contains(path, 'build.sbt') THEN 'sbt' END AS build_system
  FROM main_files)
SELECT build_system, count(DISTINCT repository_id) AS repositories
FROM tagged WHERE build_system IS NOT NULL GROUP BY build_system"""


def language_share_per_project(spark: SparkSession, source) -> DataFrame:
    """Per repository and language: files, bytes and byte share of main files."""
    h = History.of(spark, source)
    files = nav.main_files(h).filter(F.col("lang").isNotNull())
    sized = files.join(h.blobs.select("blob_id", "size"), "blob_id", "left")
    per_lang = (sized.groupBy("repository_id", "lang")
                .agg(F.count(F.lit(1)).alias("files"),
                     F.sum(F.coalesce("size", F.lit(0))).cast("long").alias("bytes")))
    # the per-repository total is a window over the already aggregated rows
    # (one row per language), never over the files themselves
    total = F.sum("bytes").over(Window.partitionBy("repository_id"))
    return per_lang.withColumn(
        "share", F.when(total == 0, F.lit(None)).otherwise(F.col("bytes") / total).cast("double"))


LANGUAGE_SHARE_PER_PROJECT_SQL = "WITH " + MAIN_FILES + """,
per_lang AS (
  SELECT f.repository_id, f.lang, count(*) AS files,
         CAST(sum(coalesce(b.size, 0)) AS BIGINT) AS bytes
  FROM main_files f LEFT JOIN blobs b ON f.blob_id = b.blob_id
  WHERE f.lang IS NOT NULL GROUP BY f.repository_id, f.lang)
SELECT repository_id, lang, files, bytes,
  CASE WHEN sum(bytes) OVER (PARTITION BY repository_id) = 0 THEN NULL
       ELSE bytes / sum(bytes) OVER (PARTITION BY repository_id) END AS share
FROM per_lang"""


def test_file_share(files: DataFrame, test_folders: tuple[str, ...] = TEST_FOLDERS) -> DataFrame:
    """Files and test files per repository and language, from repository_id, path, lang.

    A test file lies under a folder of such a name at any depth, whatever its
    case; its own name doesn't count.  A null language is a group of its own.
    """
    parts = F.split(F.lower("path"), "/")
    folders = F.slice(parts, F.lit(1), F.size(parts) - 1)
    in_tests = F.arrays_overlap(folders, F.array(*(F.lit(name.lower()) for name in test_folders)))
    return (files.dropDuplicates(["repository_id", "path"]).groupBy("repository_id", "lang")
            .agg(F.count(F.lit(1)).alias("files"), F.count_if(in_tests).alias("test_files"))
            .withColumn("share", F.col("test_files") / F.col("files")))


def test_file_share_per_project(spark: SparkSession, folder: str,
                                test_folders: tuple[str, ...] = TEST_FOLDERS) -> DataFrame:
    """How much of each repository's current main branch is test code, per language."""
    repositories = nav.url_repositories(History.of(spark, folder))
    return test_file_share(read_snapshot(spark, folder).join(repositories, "repository_id", "left_semi"), test_folders)


TEST_FILE_SHARE_PER_PROJECT_SQL = "WITH " + URL_REPOS + """,
files AS (
  SELECT DISTINCT repository_id, path, lang,
         list_has_any(string_split(lower(path), '/')[:-2], ['test', 'tests', 'spec', '__tests__']) AS in_tests
  FROM snapshot_files WHERE repository_id IN (SELECT repository_id FROM url_repos))
SELECT repository_id, lang, count(*) AS files, count(*) FILTER (WHERE in_tests) AS test_files,
       count(*) FILTER (WHERE in_tests) / count(*) AS share
FROM files GROUP BY 1, 2"""


def file_extension(path: str) -> F.Column:
    """Lower-cased text after the last dot of the file's base name; '' when
    the base name has no dot (``Makefile``) or ends in one."""
    base = F.substring_index(F.col(path), "/", -1)
    return F.when(F.instr(base, ".") > 0, F.lower(F.substring_index(base, ".", -1))).otherwise(F.lit(""))


def file_type_histogram_by_extension(spark: SparkSession, source) -> DataFrame:
    """Main files per file-name extension, with the language labels those
    files carry and how many have none: a check of the labels against names
    (an extension with several labels, or many unlabelled files, stands out)."""
    files = nav.main_files(History.of(spark, source))
    return (files.groupBy(file_extension("path").alias("extension"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_distinct("repository_id").alias("repositories"),
                 F.array_sort(F.collect_set("lang")).alias("langs"),
                 F.sum(F.col("lang").isNull().cast("long")).alias("unlabelled")))


FILE_TYPE_HISTOGRAM_BY_EXTENSION_SQL = "WITH " + MAIN_FILES + """,
named AS (
  SELECT repository_id, lang, string_split(path, '/')[-1] AS base FROM main_files),
ext AS (
  SELECT repository_id, lang,
         CASE WHEN contains(base, '.') THEN lower(string_split(base, '.')[-1]) ELSE '' END AS extension
  FROM named)
SELECT extension, count(*) AS files, count(DISTINCT repository_id) AS repositories,
       coalesce(list_sort(list(DISTINCT lang) FILTER (WHERE lang IS NOT NULL)), []) AS langs,
       CAST(sum(CASE WHEN lang IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unlabelled
FROM ext GROUP BY extension"""


def largest_files_per_language(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """The ``k`` largest main files of each language by blob size (ties go to
    the smaller repository id, then path; files whose blob is unknown are left
    out).  The rank filter is applied inside every task before the shuffle, so
    a language holding most files sends only ``k`` rows per task."""
    h = History.of(spark, source)
    files = nav.main_files(h).filter(F.col("lang").isNotNull())
    sized = files.join(h.blobs.select("blob_id", "size"), "blob_id")
    w = Window.partitionBy("lang").orderBy(F.desc("size"), F.asc("repository_id"), F.asc("path"))
    return (sized.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("lang", "rank", "repository_id", "path", "blob_id", "size"))


LARGEST_FILES_PER_LANGUAGE_SQL = "WITH " + MAIN_FILES + """
SELECT lang, rank, repository_id, path, blob_id, size FROM (
  SELECT f.lang, f.repository_id, f.path, f.blob_id, b.size,
         CAST(row_number() OVER (PARTITION BY f.lang
                                 ORDER BY b.size DESC, f.repository_id, f.path) AS INTEGER) AS rank
  FROM main_files f JOIN blobs b ON f.blob_id = b.blob_id
  WHERE f.lang IS NOT NULL)
WHERE rank <= 3"""


def language_trend_by_year(spark: SparkSession, source) -> DataFrame:
    """Per year and language, repositories whose main commits of that year had such files."""
    h = History.of(spark, source)
    commits = (nav.main_history(h)
               .select("repository_id", F.col("hash").alias("commit_hash"),
                       year_of("committer_date").alias("year"))
               .distinct())
    langs = h.tree_entries.filter(F.col("lang").isNotNull()).select("repository_id", "commit_hash", "lang")
    # distinct (commit, lang) first: a commit's tree repeats a language many times
    langs = langs.distinct()
    return (langs.join(commits, ["repository_id", "commit_hash"], "inner")
            .groupBy("year", "lang")
            .agg(F.count_distinct("repository_id").alias("repositories")))


LANGUAGE_TREND_BY_YEAR_SQL = "WITH " + MAIN_HISTORY + f"""
SELECT {utc_year('c.committer_date')} AS year, t.lang,
       count(DISTINCT c.repository_id) AS repositories
FROM main_history c JOIN tree_entries t
  ON t.repository_id = c.repository_id AND t.commit_hash = c.hash
WHERE t.lang IS NOT NULL GROUP BY 1, 2"""


def approx_blob_size_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of blob size per language among main files.

    ``percentile_approx`` keeps a mergeable sketch per language, so the work is
    map-side combined; with ``accuracy`` 10000 the rank error is at most 1/10000
    of the files, well inside one percent.
    """
    h = History.of(spark, source)
    sized = (nav.main_files(h).filter(F.col("lang").isNotNull())
             .join(h.blobs.select("blob_id", "size"), "blob_id", "inner"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sized.groupBy("lang")
            .agg(F.count(F.lit(1)).alias("files"), q.alias("__q"))
            .select("lang", "files",
                    F.col("__q")[0].cast("long").alias("p50"),
                    F.col("__q")[1].cast("long").alias("p90"),
                    F.col("__q")[2].cast("long").alias("p99")))
