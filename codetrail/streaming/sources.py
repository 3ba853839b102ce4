"""Reading a history table as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codetrail import schema as S
from codetrail.sources import files as fs
from codetrail.sources.history import table_path


def read_stream(spark: SparkSession, source: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<source>/<name>.parquet`` with its declared schema.

    The path may be a folder that new Parquet files land in (the usual
    streaming layout) or a single file, which then arrives as one batch.
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(S.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    # a lone file: stream its folder, filtered to that one name
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(source)
