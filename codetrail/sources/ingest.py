"""Ingest and integrity checks for the six history tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codetrail.operators import navigation as nav
from codetrail.operators.scan import DEFAULT_CHUNK
from codetrail.session import distinct_rows, run_dir, stored
from codetrail.sources.history import TABLE_NAMES, History, read_table, table_path

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("duplicates_dropped", T.LongType()),
])


def _ingest_table(spark: SparkSession, df: DataFrame, name: str, out: str) -> tuple[str, int, int, int]:
    target = table_path(out, name)
    distinct_rows(df).write.mode("overwrite").parquet(target)
    rows_read = df.count()
    rows_written = spark.read.parquet(target).count()
    return name, rows_read, rows_written, rows_read - rows_written


def ingest_history(spark: SparkSession, source: str, out: str | None = None,
                   fmt: str = "parquet", concurrency: int = 1) -> DataFrame:
    """Read the raw tables with declared schemas, drop exact repeated rows, write
    canonical tables under ``out`` (as ``<out>/<table>.parquet``) and a load summary.

    A stored column of another type fails the load.  Rows differing in any
    column (case and white space included) are kept apart; equal rows,
    nulls compared equal, become one.  The output folder is itself a valid
    source, and ingesting it again drops nothing.  With ``concurrency`` above
    1 that many tables are written at once, as concurrent Spark jobs.
    """
    out = out or run_dir(spark, "ingest_history")
    tables = {name: read_table(spark, source, name, fmt, strict=True) for name in TABLE_NAMES}
    if concurrency <= 1:
        counts = [_ingest_table(spark, df, name, out) for name, df in tables.items()]
    else:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            futures = [pool.submit(_ingest_table, spark, df, name, out) for name, df in tables.items()]
            counts = [f.result() for f in futures]
    summary_path = f"{out}/_load_summary"
    spark.createDataFrame(counts, SUMMARY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(summary_path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)


COMMIT_KEY = ["repository_id", "reference_name", "hash"]

CHECK_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def _rows_without(rows: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Distinct ``rows`` whose ``key`` is null or not in ``known``."""
    unknown = stored(rows.select(*key).distinct().join(known.select(*key), key, "left_anti"), "unknown_keys")
    same = [rows[c].eqNullSafe(unknown[c]) for c in key]
    return rows.join(unknown, same, "left_semi").distinct()


def _outside_parent(nodes: DataFrame) -> DataFrame:
    """Nodes that name a parent, but no node at that place encloses them.

    Places are compared, each with the farthest end of a node there and the
    range of its children; only nodes below a place that fails are looked at.
    Each node moves once, to the block of its own place, and again only if its
    parent's place is in another block.  The nodes of a blob stay side by side.
    """
    def block(place: str) -> Column:
        return F.floor(F.col(place) / F.lit(DEFAULT_CHUNK))

    dealt = (nodes.select("blob_id", "pre", "last", "parent", F.explode(F.array_distinct(F.array(block("pre"), block("parent")))).alias("block"))
             .repartition("blob_id", "block"))
    as_node = F.struct(F.col("pre").alias("at"), F.col("last").alias("end"), F.lit(None).cast("int").alias("child"))
    as_child = F.struct(F.col("parent").alias("at"), F.lit(None).cast("int").alias("end"), F.col("pre").alias("child"))
    places = (dealt.select("blob_id", "block", F.explode(F.array(as_node, as_child)).alias("p")).select("blob_id", "block", "p.*")
              .filter(block("at") == F.col("block")).groupBy("blob_id", "block", "at").agg(F.max("end").alias("end"), F.min("child").alias("low"), F.max("child").alias("high")))
    failing = stored(places.filter("high is not null and (end is null or low < at or high > end)")
                     .select(F.col("blob_id").alias("of_blob"), "at", "end"), "failing_places")
    children = nodes.filter("parent is not null")
    placed = children.filter("blob_id is not null and pre is not null")
    below = (F.col("blob_id") == F.col("of_blob")) & (F.col("parent") == F.col("at"))
    outside = F.col("end").isNull() | (F.col("pre") < F.col("at")) | (F.col("pre") > F.col("end"))
    return placed.join(failing, below & outside, "left_semi").unionByName(children.filter("blob_id is null or pre is null"))


def integrity_checks(h: History) -> dict[str, DataFrame]:
    """Offending rows per check, each row once.

    Offending keys are found first, from distinct keys alone, and stored.  They
    are few in a sound history, so whole rows are only filtered, not shuffled;
    exact repeats are reduced after that, on the offending rows.
    """
    commit_keys = h.commits.select(*COMMIT_KEY)

    # a key has several distinct rows exactly when its smallest and largest
    # rows differ; only keys that occur more than once can
    row = F.struct(*[c for c in h.commits.columns])
    repeated_keys = stored(h.commits.groupBy(*COMMIT_KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*COMMIT_KEY), "repeated_keys")
    repeated = nav.likely_among(h.commits, repeated_keys, COMMIT_KEY)
    conflict_keys = stored(repeated.join(repeated_keys, COMMIT_KEY, "left_semi").groupBy(*COMMIT_KEY)
                           .agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
                           .filter(F.col("__lo") != F.col("__hi"))
                           .select(*COMMIT_KEY), "conflict_keys")
    tips = h.refs.withColumnRenamed("name", "reference_name")
    index_gaps = (h.commits.select("repository_id", "reference_name", "index").distinct()
                  .groupBy("repository_id", "reference_name")
                  .agg(F.count(F.lit(1)).alias("distinct_indexes"),
                       F.min("index").alias("min_index"), F.max("index").alias("max_index"))
                  .filter((F.col("min_index") != 0)
                          | (F.col("max_index") != F.col("distinct_indexes") - 1)))
    return {
        "ref_without_commit": h.refs.join(
            nav.likely_among(commit_keys, tips, COMMIT_KEY).withColumnRenamed("reference_name", "name"),
            ["repository_id", "name", "hash"], "left_anti").distinct(),
        "ref_unknown_repository": h.refs.join(h.repositories.select("repository_id"),
                                              "repository_id", "left_anti").distinct(),
        "entry_unknown_commit": _rows_without(
            h.tree_entries, commit_keys.select("repository_id", F.col("hash").alias("commit_hash")), ["repository_id", "commit_hash"]),
        "entry_unknown_blob": _rows_without(h.tree_entries, h.blobs, ["blob_id"]),
        "node_unknown_blob": _rows_without(h.nodes, h.blobs, ["blob_id"]),
        "node_bad_interval": h.nodes.filter("last < pre").unionByName(_outside_parent(h.nodes)).distinct(),
        "commit_conflict": repeated.join(conflict_keys, COMMIT_KEY, "left_semi").distinct(),
        "index_gap": index_gaps,
    }


def validate_history(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Count violating rows per integrity check; write each check's offending
    rows to ``<out>/quarantine/<check>`` and the counts to ``<out>/checks``."""
    out = out or run_dir(spark, "validate_history")
    h = History.of(spark, source)
    counts = []
    for name, offending in integrity_checks(h).items():
        path = f"{out}/quarantine/{name}"
        offending.write.mode("overwrite").parquet(path)
        found = spark.read.schema(offending.schema).parquet(path)
        # rows in conflict are one violation of their key
        counts.append((name, (found.select(*COMMIT_KEY).distinct() if name == "commit_conflict" else found).count()))
    checks_path = f"{out}/checks"
    spark.createDataFrame(counts, CHECK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(checks_path)
    return spark.read.schema(CHECK_SCHEMA).parquet(checks_path)


INGEST_HISTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates_dropped"""
    for t in TABLE_NAMES)

VALIDATE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM refs), e AS (SELECT DISTINCT * FROM tree_entries),
n AS (SELECT DISTINCT * FROM nodes), c AS (SELECT DISTINCT * FROM commits)
SELECT 'ref_without_commit' AS check_name, count(*) AS violations FROM r
  WHERE NOT EXISTS (SELECT 1 FROM commits k WHERE k.repository_id = r.repository_id
                    AND k.reference_name = r.name AND k.hash = r.hash)
UNION ALL SELECT 'ref_unknown_repository', count(*) FROM r
  WHERE repository_id NOT IN (SELECT repository_id FROM repositories)
UNION ALL SELECT 'entry_unknown_commit', count(*) FROM e
  WHERE NOT EXISTS (SELECT 1 FROM commits k WHERE k.repository_id = e.repository_id AND k.hash = e.commit_hash)
UNION ALL SELECT 'entry_unknown_blob', count(*) FROM e WHERE blob_id NOT IN (SELECT blob_id FROM blobs)
UNION ALL SELECT 'node_unknown_blob', count(*) FROM n WHERE blob_id NOT IN (SELECT blob_id FROM blobs)
UNION ALL SELECT 'node_bad_interval', count(*) FROM n
  WHERE n.last < n.pre OR (n.parent IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM nodes p WHERE p.blob_id = n.blob_id AND p.pre = n.parent
      AND p.pre <= n.pre AND n.pre <= p.last))
UNION ALL SELECT 'commit_conflict', count(*) FROM (
  SELECT repository_id, reference_name, hash FROM c GROUP BY 1, 2, 3 HAVING count(*) > 1)
UNION ALL SELECT 'index_gap', count(*) FROM (
  SELECT repository_id, reference_name FROM (SELECT DISTINCT repository_id, reference_name, "index" FROM commits)
  GROUP BY 1, 2 HAVING min("index") <> 0 OR max("index") <> count(*) - 1)"""
