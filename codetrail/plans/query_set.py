"""Run the whole query set, writing each result to its own folder, resumably.

A result counts as done once its folder carries Spark's ``_SUCCESS`` marker,
which the job commit writes only after every task's output is in place; so a
stop in the middle leaves no result that looks complete, and a rerun skips the
finished ones and rewrites the rest.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codetrail.operators import navigation as nav
from codetrail.plans import activity, databases, files, languages, licenses, references, syntax
from codetrail.session import run_dir, shared_dir
from codetrail.sources import files as fs
from codetrail.sources.history import History

# The query set in its run order, each with its default parameters.
QUERY_SET = (
    ("most_used_languages", languages.most_used_languages),
    ("projects_multi_language", languages.projects_multi_language),
    ("projects_using_language", languages.projects_using_language),
    ("projects_created_per_year", activity.projects_created_per_year),
    ("lang_projects_active_in_year", activity.lang_projects_active_in_year),
    ("year_most_lang_projects", activity.year_most_lang_projects),
    ("commits_in_lang_projects", activity.commits_in_lang_projects),
    ("fix_commits_touching_lang", activity.fix_commits_touching_lang),
    ("committers_per_project", activity.committers_per_project),
    ("lang_project_commits_by_year", activity.lang_project_commits_by_year),
    ("java_build_systems", languages.java_build_systems),
    ("most_used_licenses", licenses.most_used_licenses),
    ("projects_multi_license", licenses.projects_multi_license),
    ("databases_per_project", databases.databases_per_project),
    ("projects_per_database", databases.projects_per_database),
    ("database_use_by_language", databases.database_use_by_language),
    ("largest_projects_by_nodes", syntax.largest_projects_by_nodes),
    ("invalid_files_per_project", syntax.invalid_files_per_project),
    ("fields_per_project", syntax.fields_per_project),
    ("varargs_per_project_year", syntax.varargs_per_project_year),
    ("keyword_use_per_project", syntax.keyword_use_per_project),
    ("attribute_types_per_project", syntax.attribute_types_per_project),
    ("attribute_count_per_type", syntax.attribute_count_per_type),
    ("public_methods_per_project", syntax.public_methods_per_project),
    ("commits_from_head", references.commits_from_head),
    ("head_commits_by_index", references.head_commits_by_index),
    ("blobs_per_commit", files.blobs_per_commit),
    ("last_blobs_non_forks", files.last_blobs_non_forks),
    ("methods_per_blob", syntax.methods_per_blob),
    ("call_argument_tokens", syntax.call_argument_tokens),
    ("declared_argument_tokens", syntax.declared_argument_tokens),
    ("default_arguments_per_blob", syntax.default_arguments_per_blob),
    ("lambdas_per_blob", syntax.lambdas_per_blob),
    ("private_methods_per_blob", syntax.private_methods_per_blob),
    ("comment_lines_per_blob", syntax.comment_lines_per_blob),
    ("commits_per_committer_month", activity.commits_per_committer_month),
    ("commits_with_many_refs", references.commits_with_many_refs),
)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def default_output(spark: SparkSession, source) -> str:
    """A folder per state of the source's files: a rerun finds what a stopped run
    wrote, and changed tables are never answered from old results.  Loaded
    tables have no such state and get a new folder."""
    if not isinstance(source, str):
        return run_dir(spark, "run_query_set")
    return f"{shared_dir(spark)}/run_query_set/{fs.fingerprint(spark, source)[:16]}"


def _materialise(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    if not fs.is_complete(spark, folder):
        df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _with_shared_file_sets(spark: SparkSession, h: History, out: str) -> History:
    """Write the latest main-branch files and the HEAD files once; almost every
    query starts from one of them, and deriving them scans all tree entries."""
    main = _materialise(spark, nav.main_files(h), f"{out}/_main_files")
    head = _materialise(spark, nav.head_files(h), f"{out}/_head_files")
    return h.with_file_sets(main_files=main, head_files=head)


def _run_one(spark: SparkSession, h: History, out: str, name: str, query) -> tuple[str, int]:
    folder = f"{out}/{name}"
    if not fs.is_complete(spark, folder):
        start = time.monotonic()
        query(spark, h).write.mode("overwrite").parquet(folder)
        took = spark.range(1).select(F.lit(name).alias("query"), F.lit(time.monotonic() - start).alias("seconds"))
        took.write.mode("overwrite").parquet(f"{out}/_seconds/{name}")
    return name, spark.read.parquet(folder).count()


def run_query_set(spark: SparkSession, source, out: str | None = None,
                  query_set=QUERY_SET, concurrency: int = 1) -> DataFrame:
    """Run every query with its defaults; write ``<out>/<query>`` and a summary.

    The tables are loaded once, the two file sets most queries start from are
    written once and shared, and each query is one Spark job whose result is
    written straight from the executors.  With ``concurrency`` above 1 that
    many queries are submitted at once from separate threads, as independent
    Spark jobs sharing the executors; small queries then no longer leave most
    of the cluster idle.  The summary keeps the query set's order either way.
    ``<out>/_seconds/<query>`` tells how long a query took to run and write.
    """
    out = (out or default_output(spark, source)).rstrip("/")
    h = _with_shared_file_sets(spark, History.of(spark, source), out)
    if concurrency <= 1:
        counts = [_run_one(spark, h, out, name, query) for name, query in query_set]
    else:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            futures = [pool.submit(_run_one, spark, h, out, name, query) for name, query in query_set]
            counts = [f.result() for f in futures]
    summary = f"{out}/_summary"
    spark.createDataFrame(counts, SUMMARY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(summary)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary)
