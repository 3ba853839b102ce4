"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that every job of the library is written for: adaptive execution
# re-plans joins and partition counts from runtime sizes, splits skewed
# partitions (one repository can hold a large share of all rows), and dates are
# read in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # streaming state (one entry per commit or blob seen) lives in RocksDB on
    # local disk instead of the executor heap, so it can outgrow memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Hashes of rows that one task counts, some 100 MB there.
MOST_COUNTED = 1_000_000
#: Keys whose hashes are sent to every executor, some 100 MB there; more are joined by a shuffle.
MOST_SENT = 4_000_000


def create_session(master: str | None = None, app_name: str = "codetrail",
                   shuffle_partitions: int | None = None,
                   extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or get) a session with the library's defaults.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; size
    ``shuffle_partitions`` to the data (about 128-256 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  When the setting is absent
    and Spark runs in local mode (tests, a laptop) a fresh temporary folder is
    taken and registered as the checkpoint folder; on a cluster a missing
    setting is an error, because a machine-local folder is not visible to the
    other executors and does not survive their loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    local = tempfile.mkdtemp(prefix="codetrail-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` for wide rows that seldom repeat.

    Only a hash of each row is shuffled to find those that may repeat.  The others
    stay where they are read, so no task has to hold or move them.  Hashes are dealt
    before they are counted, to more tasks the more rows there are.
    """
    row_hash = F.xxhash64(*df.columns)
    hashes = df.select(row_hash.alias("row_hash")).repartition(df.count() // MOST_COUNTED + 1, "row_hash")
    repeated = stored(hashes.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("row_hash"), "repeated_rows")
    found = repeated.count()
    if not found:
        return df
    if found <= MOST_SENT:
        repeated = F.broadcast(repeated)
    same = row_hash == F.col("row_hash")
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").distinct())


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    For a result that several parts of a query need: each would compute it again,
    with all its shuffles.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
