"""Merging snapshots into stored tables: references and file contents.

Parquet files are immutable, so a merge that replaces rows writes a new
version of the table (``<root>/v=<n>``) and readers take the newest complete
version; an insert-only merge appends new files and never touches old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail import schema as S
from codetrail.session import run_dir
from codetrail.sources import files as fs
from codetrail.sources.history import History


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = [int(d[2:]) for d in fs.list_dirs(spark, root)
                if d.startswith("v=") and d[2:].isdigit() and fs.is_complete(spark, f"{root}/{d}")]
    return max(versions) if versions else None


def read_versioned(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete version of a versioned table (empty when none)."""
    v = latest_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={v}")


def merge_refs(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """References after merging ``snapshot`` into ``current``.

    Every (repository_id, name) of the snapshot takes the snapshot's hash;
    references of a snapshot repository that the snapshot lacks are deleted;
    repositories absent from the snapshot keep their references.  Names
    compare exactly.  Merging the same snapshot again changes nothing.
    """
    snap = (snapshot.groupBy("repository_id", "name").agg(F.min("hash").alias("hash")))
    kept = current.join(snap.select("repository_id"), "repository_id", "left_anti")
    return snap.unionByName(kept.select("repository_id", "name", "hash"))


def refs_upsert(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Merge the refs of ``source`` into the reference table at ``target``
    (a new, empty table in the shared folder when not given)."""
    target = target or run_dir(spark, "refs_table")
    h = History.of(spark, source)
    current_version = latest_version(spark, target)
    current = read_versioned(spark, target, S.REFS)
    merged = merge_refs(current, h.refs)
    next_version = 0 if current_version is None else current_version + 1
    path = f"{target}/v={next_version}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(S.REFS).parquet(path)


BLOB_STORE_COLUMNS = ["blob_id", "content", "size"]


def new_blobs(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose blob_id is not stored yet, one per blob_id.

    Should one batch carry two rows for one id, the one with the smallest
    (size, content) is taken, so the choice never depends on batch order.
    """
    first = F.min(F.struct("size", "content")).alias("b")
    fresh = incoming.join(store.select("blob_id"), "blob_id", "left_anti")
    return fresh.groupBy("blob_id").agg(first).select("blob_id", "b.content", "b.size")


def blob_store_merge(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """Insert-only merge of file contents into the content store at ``store``.

    Only blob ids not yet stored are appended; stored rows are never rewritten.
    Without ``store`` a new, empty store in the shared folder is used.
    """
    store = store or run_dir(spark, "blob_store")
    h = History.of(spark, source)
    current = (spark.read.schema(S.BLOBS).parquet(store) if fs.has_data(spark, store)
               else spark.createDataFrame([], S.BLOBS))
    new_blobs(current, h.blobs.select(*BLOB_STORE_COLUMNS)).write.mode("append").parquet(store)
    return spark.read.schema(S.BLOBS).parquet(store)


REFS_UPSERT_SQL = "SELECT repository_id, name, min(hash) AS hash FROM refs GROUP BY 1, 2"

BLOB_STORE_MERGE_SQL = """
SELECT blob_id, arg_min(content, (size, content)) AS content, min(size) AS size FROM blobs GROUP BY 1"""
