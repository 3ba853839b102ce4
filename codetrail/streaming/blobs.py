"""Streaming license detection over arriving file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codetrail.functions.licenses import license_label
from codetrail.session import run_dir
from codetrail.streaming.sources import read_stream


def label_new_blobs(stream: DataFrame) -> DataFrame:
    """Each blob id once, with its license label."""
    return (stream.dropDuplicates(["blob_id"])
            .select("blob_id", license_label("content").alias("license")))


def streaming_license_detection(spark: SparkSession, source: str, target: str | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the license label of every new blob to a Parquet table (exactly once)."""
    base = run_dir(spark, "streaming_license_detection")
    target, checkpoint = target or f"{base}/table", checkpoint or f"{base}/checkpoint"
    stream = read_stream(spark, source, "blobs", max_files_per_trigger)
    query = (label_new_blobs(stream).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).option("path", target)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("blob_id string, license string").parquet(target)
