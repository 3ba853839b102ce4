"""Streaming jobs over commits: keyed upsert, monthly counts, fix alerts.

Every job keeps its progress and operator state in a checkpoint folder in the
shared folder, so a stopped job restarts where it left off.  Sinks are either
Spark's file sink (exactly once through its commit log) or ``foreachBatch``
writes that a replayed batch repeats with the same outcome, so a replay never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codetrail import schema as S
from codetrail.functions.text import mentions_fix, utc_month, utc_year
from codetrail.session import run_dir
from codetrail.sources import files as fs
from codetrail.streaming.sources import read_stream

COMMIT_KEY = ["repository_id", "reference_name", "hash"]
COMMIT_COLUMNS = [f.name for f in S.COMMITS.fields]
BUCKETED_COMMITS = T.StructType([*S.COMMITS.fields, T.StructField("bucket", T.IntegerType())])
MONTH_COUNTS = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                             T.StructField("commits", T.LongType()), T.StructField("batch_id", T.LongType())])


def _folders(spark: SparkSession, job: str, target: str | None, checkpoint: str | None):
    base = run_dir(spark, job)
    return target or f"{base}/table", checkpoint or f"{base}/checkpoint"


def _create(spark: SparkSession, schema: T.StructType, target: str, partition: str) -> None:
    """Write an empty table where there is none yet."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(target)


def _overwrite_batch(target: str):
    """foreachBatch writer: each batch's rows go to ``<target>/batch_id=<id>``;
    a replayed batch replaces its own folder (dynamic partition overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))
    return write


def surviving_row_order():
    """Ordering whose minimum is the surviving row of a key: greatest
    committer_date, then greatest index, then smallest message, nulls last."""
    return F.struct(F.col("committer_date").isNull().alias("d_null"), (-F.unix_micros("committer_date")).alias("d"),
                    F.col("index").isNull().alias("i_null"), (-F.col("index")).alias("i"),
                    F.col("message").isNull().alias("m_null"), F.col("message").alias("m"))


def one_row_per_key(commits: DataFrame) -> DataFrame:
    """The surviving row of every key; rows that tie in the order are settled by
    their other columns, so a rerun keeps the same one."""
    best = F.min(F.struct(surviving_row_order(), F.struct(*COMMIT_COLUMNS).alias("row")))
    return commits.groupBy(*COMMIT_KEY).agg(best.alias("best")).select("best.row.*")


def read_upserted_commits(spark: SparkSession, target: str) -> DataFrame:
    """The commits table that :func:`commit_stream_upsert` keeps."""
    return spark.read.schema(BUCKETED_COMMITS).parquet(target)


def merge_batch(target: str, staging: str, buckets: int):
    """foreachBatch writer: merges a batch into the table at ``target``.

    Only the buckets of repositories in the batch are read and rewritten.  The
    merged buckets are written whole to ``staging`` before they replace the old
    ones, so a batch that is stopped half-way through is finished from there.
    """
    bucket = F.pmod(F.xxhash64("repository_id"), F.lit(buckets)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = f"{staging}/batch_id={batch_id}"
        finished_earlier = fs.is_complete(spark, merged)
        if not finished_earlier:
            touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most ``buckets`` numbers
            stored = read_upserted_commits(spark, target).filter(F.col("bucket").isin(touched))
            rows = one_row_per_key(stored.select(*COMMIT_COLUMNS).unionByName(batch.select(*COMMIT_COLUMNS)))
            # rebalancing splits the bucket of a very large repository over several tasks and files
            (rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(merged))
        (read_upserted_commits(spark, merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(target))
        if not finished_earlier:
            fs.delete(spark, merged)
    return write


def commit_stream_upsert(spark: SparkSession, source: str, target: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Upsert the commits stream into a table keyed by (repository, reference, hash).

    The table at ``target`` holds one row per key after every batch, in
    ``buckets`` folders by repository; keep their number for the life of a table.
    Runs until all available input is processed (restartable from
    ``checkpoint``) and returns the resulting table, empty if no commit came.
    """
    target, checkpoint = _folders(spark, "commit_stream_upsert", target, checkpoint)
    _create(spark, BUCKETED_COMMITS, target, "bucket")
    stream = read_stream(spark, source, "commits", max_files_per_trigger)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(merge_batch(target, f"{checkpoint}/merged", buckets))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_upserted_commits(spark, target).select(*COMMIT_COLUMNS)


def monthly_new_commits(stream: DataFrame) -> DataFrame:
    """Distinct (repository, hash) per UTC month, counted over the whole stream.

    Deduplication state holds one entry per commit; the month table is small
    (one row per calendar month) and is emitted whole each batch.  No watermark:
    late commits still count.
    """
    commits = stream.select("repository_id", "hash",
                            utc_year("committer_date").alias("year"),
                            utc_month("committer_date").alias("month"))
    return (commits.dropDuplicates(["repository_id", "hash"])
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("commits")))


def read_latest_batch(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest batch folder (complete-mode outputs rewrite everything)."""
    df = spark.read.schema(schema).parquet(target)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id", "left_semi").drop("batch_id")


def streaming_commits_per_month(spark: SparkSession, source: str, target: str | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of distinct commits per month from the commits stream."""
    target, checkpoint = _folders(spark, "streaming_commits_per_month", target, checkpoint)
    _create(spark, MONTH_COUNTS, target, "batch_id")
    stream = read_stream(spark, source, "commits", max_files_per_trigger)
    query = (monthly_new_commits(stream).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_overwrite_batch(target))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest_batch(spark, target, MONTH_COUNTS)


def fix_alerts(stream: DataFrame) -> DataFrame:
    """Each distinct (repository, hash) whose message mentions fix, once."""
    return (stream.filter(mentions_fix("message"))
            .dropDuplicates(["repository_id", "hash"])
            .select("repository_id", "hash", "message", "committer_date"))


def streaming_fix_alerts(spark: SparkSession, source: str, target: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one alert per fix commit to a Parquet table (exactly once)."""
    target, checkpoint = _folders(spark, "streaming_fix_alerts", target, checkpoint)
    stream = read_stream(spark, source, "commits", max_files_per_trigger)
    query = (fix_alerts(stream).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).option("path", target)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    columns = ["repository_id", "hash", "message", "committer_date"]
    return spark.read.schema(T.StructType([S.COMMITS[c] for c in columns])).parquet(target)


COMMIT_STREAM_UPSERT_SQL = """
SELECT repository_id, reference_name, hash, "index", message, author_name, author_email, author_date,
       committer_name, committer_email, committer_date, parents FROM (
  SELECT *, row_number() OVER (PARTITION BY repository_id, reference_name, hash
    ORDER BY committer_date DESC, "index" DESC, message ASC NULLS LAST) AS rn FROM commits)
WHERE rn = 1"""

STREAMING_COMMITS_PER_MONTH_SQL = """
SELECT CAST(year(committer_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(committer_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(DISTINCT (repository_id, hash)) AS commits
FROM commits GROUP BY 1, 2"""

STREAMING_FIX_ALERTS_SQL = """
SELECT repository_id, hash, min(message) AS message, min(committer_date) AS committer_date FROM commits
WHERE contains(message, 'fix') OR contains(message, 'Fix') OR contains(message, 'FIX')
GROUP BY 1, 2"""
