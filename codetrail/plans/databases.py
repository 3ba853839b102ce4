"""Database mentions in file contents, per file, repository and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.functions.databases import DATABASES, database_tags
from codetrail.functions.text import as_text
from codetrail.operators import navigation as nav
from codetrail.plans.sql_parts import MAIN_FILES, text
from codetrail.sources.history import History


def file_database_tags(spark: SparkSession, source) -> DataFrame:
    """Database labels mentioned by every distinct file content."""
    h = History.of(spark, source)
    return h.blobs.select("blob_id", as_text("content").alias("text")).select("blob_id", database_tags("text").alias("databases"))


def _tags_sql(col: str) -> str:
    t = text(col)
    items = []
    for label, needles in DATABASES:
        cond = " OR ".join(f"coalesce(contains({t}, '{n}'), false)" for n in needles)
        items.append(f"CASE WHEN {cond} THEN '{label}' END")
    return f"list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))"


FILE_DATABASE_TAGS_SQL = f"SELECT blob_id, {_tags_sql('content')} AS databases FROM blobs"


def tagged_main_files(h: History) -> DataFrame:
    """Main files exploded to one row per database label their blob mentions.

    Each blob is searched where it is read, once however many trees share it, and
    only its labels are joined to the files: contents are never shuffled.
    """
    tags = (h.blobs.select("blob_id", as_text("content").alias("text"))
            .select("blob_id", F.explode(database_tags("text")).alias("database")))
    return nav.main_files(h).join(tags, "blob_id", "inner")


TAGGED_MAIN_FILES_SQL = MAIN_FILES + f""",
tags AS (SELECT blob_id, unnest({_tags_sql('content')}) AS database FROM blobs),
tagged AS (SELECT f.*, t.database FROM main_files f JOIN tags t ON f.blob_id = t.blob_id)"""


def databases_per_project(spark: SparkSession, source) -> DataFrame:
    """The distinct database labels mentioned by each repository's main files."""
    tagged = tagged_main_files(History.of(spark, source))
    return (tagged.groupBy("repository_id")
            .agg(F.array_sort(F.collect_set("database")).alias("databases")))


DATABASES_PER_PROJECT_SQL = "WITH " + TAGGED_MAIN_FILES_SQL + """
SELECT repository_id, list_sort(list(DISTINCT database)) AS databases FROM tagged GROUP BY 1"""


def projects_per_database(spark: SparkSession, source) -> DataFrame:
    """Repositories mentioning each database among their main files, most first."""
    tagged = tagged_main_files(History.of(spark, source))
    return (tagged.select("repository_id", "database").distinct()
            .groupBy("database").agg(F.count(F.lit(1)).alias("repositories"))
            .orderBy(F.desc("repositories"), F.asc("database")))


PROJECTS_PER_DATABASE_SQL = "WITH " + TAGGED_MAIN_FILES_SQL + """
SELECT database, count(DISTINCT repository_id) AS repositories FROM tagged
GROUP BY 1 ORDER BY repositories DESC, database"""


def database_use_by_language(spark: SparkSession, source) -> DataFrame:
    """Main files per language (null kept) and database label, long form."""
    tagged = tagged_main_files(History.of(spark, source))
    return tagged.groupBy("lang", "database").agg(F.count(F.lit(1)).alias("files"))


DATABASE_USE_BY_LANGUAGE_SQL = "WITH " + TAGGED_MAIN_FILES_SQL + """
SELECT lang, database, count(*) AS files FROM tagged GROUP BY 1, 2"""
