"""Materialised file views: the files with content and language that most
history questions start from, written partitioned by language so that a
question about one language reads one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codetrail.operators import navigation as nav
from codetrail.plans.sql_parts import MAIN_FILES
from codetrail.session import distinct_rows, run_dir
from codetrail.sources.history import History

FILE_COLUMNS = ["repository_id", "commit_hash", "path", "blob_id", "lang", "content"]


def write_by_language(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    # sorting each task's rows by language lets a task write its language
    # folders one after another instead of keeping one open file per language
    files = files.select(*FILE_COLUMNS)
    # a view is replaced as a whole: a language that is gone leaves no folder behind;
    # most of it are hexadecimal ids, which zstd halves and the usual codec leaves as they are
    (files.sortWithinPartitions("lang").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").option("compression", "zstd").partitionBy("lang").parquet(out))
    return spark.read.schema(files.schema).parquet(out).select(*FILE_COLUMNS)


def main_branch_files(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Files, with content and language, at the latest main-branch commit of
    every repository having a URL; written partitioned by language."""
    h = History.of(spark, source)
    files = nav.with_content(nav.main_files(h), h)
    return write_by_language(spark, files, out or run_dir(spark, "main_branch_files"))


def file_view(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Every file of every commit with its content (null when the blob is
    missing or unreadable); written partitioned by language."""
    h = History.of(spark, source)
    files = nav.with_content(distinct_rows(h.tree_entries), h)
    return write_by_language(spark, files, out or run_dir(spark, "file_view"))


MAIN_BRANCH_FILES_SQL = "WITH " + MAIN_FILES + """
SELECT f.repository_id, f.commit_hash, f.path, f.blob_id, f.lang, b.content
FROM main_files f LEFT JOIN blobs b ON f.blob_id = b.blob_id"""

FILE_VIEW_SQL = """
SELECT t.repository_id, t.commit_hash, t.path, t.blob_id, t.lang, b.content
FROM (SELECT DISTINCT * FROM tree_entries) t LEFT JOIN blobs b ON t.blob_id = b.blob_id"""
