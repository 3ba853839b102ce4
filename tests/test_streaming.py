"""Streaming jobs: results equal the batch answer, also across a restart."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from codetrail.plans import licenses
from codetrail.sources.history import History
from codetrail.streaming import blobs as blob_streams
from codetrail.streaming import commits as commit_streams

from compare import assert_same, duck


def split_table(spark, folder, name, out, parts=4):
    """Copy one table as several Parquet files: the first half now, the rest later."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    staging = f"{out}/staging_{name}"
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    files = sorted(glob.glob(f"{staging}/part-*.parquet"))
    target = f"{out}/src/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    return files, target


def land(files, target):
    for f in files:
        shutil.copy(f, target)


def test_upsert_survives_restart_and_replay(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    files, target = split_table(spark, folder, "commits", scratch)
    out, ck = f"{scratch}/table", f"{scratch}/ck"
    land(files[:2], target)
    commit_streams.commit_stream_upsert(spark, f"{scratch}/src", out, ck, max_files_per_trigger=1)
    land(files[2:], target)
    first = commit_streams.commit_stream_upsert(spark, f"{scratch}/src", out, ck, max_files_per_trigger=1)
    assert_same(first, duck(folder), commit_streams.COMMIT_STREAM_UPSERT_SQL)
    again = commit_streams.commit_stream_upsert(spark, f"{scratch}/src", out, ck)
    assert again.count() == first.count()
    # the files themselves hold one row per key
    table = spark.read.parquet(out)
    assert table.count() == table.select(*commit_streams.COMMIT_KEY).distinct().count() == first.count()


def test_half_written_batch_is_finished_from_its_staged_copy(spark, data_root, scratch):
    commits = spark.read.parquet(f"{data_root}/odd/commits.parquet")
    out, staging = f"{scratch}/table", f"{scratch}/merged"
    whole = commit_streams.merge_batch(out, staging, 4)
    commit_streams._create(spark, commit_streams.BUCKETED_COMMITS, out, "bucket")
    whole(commits, 0)
    want = commit_streams.read_upserted_commits(spark, out)
    copy = f"{staging}/batch_id=1"
    want.write.partitionBy("bucket").parquet(copy)
    expected = want.count()
    # made-up crash: one bucket was removed and not yet replaced when the batch stopped
    shutil.rmtree(glob.glob(f"{out}/bucket=*")[0])
    assert commit_streams.read_upserted_commits(spark, out).count() < expected
    whole(commits, 1)
    assert commit_streams.read_upserted_commits(spark, out).count() == expected
    whole(commits, 2)  # the same rows again
    assert commit_streams.read_upserted_commits(spark, out).count() == expected


def test_streams_without_rows_give_empty_tables(spark, data_root, scratch):
    for name in ("commits", "blobs"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{scratch}/src/{name}.parquet")
    jobs = [commit_streams.commit_stream_upsert, commit_streams.streaming_commits_per_month,
            commit_streams.streaming_fix_alerts, blob_streams.streaming_license_detection]
    for job in jobs:
        assert job(spark, f"{scratch}/src").collect() == []


def test_monthly_counts_and_alerts_across_batches(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    files, target = split_table(spark, folder, "commits", scratch)
    land(files[:1], target)
    months_out, months_ck = f"{scratch}/months", f"{scratch}/months_ck"
    alerts_out, alerts_ck = f"{scratch}/alerts", f"{scratch}/alerts_ck"
    commit_streams.streaming_commits_per_month(spark, f"{scratch}/src", months_out, months_ck, 1)
    commit_streams.streaming_fix_alerts(spark, f"{scratch}/src", alerts_out, alerts_ck, 1)
    land(files[1:], target)
    months = commit_streams.streaming_commits_per_month(spark, f"{scratch}/src", months_out, months_ck, 1)
    alerts = commit_streams.streaming_fix_alerts(spark, f"{scratch}/src", alerts_out, alerts_ck, 1)
    con = duck(folder)
    assert_same(months, con, commit_streams.STREAMING_COMMITS_PER_MONTH_SQL)
    assert_same(alerts, con, commit_streams.STREAMING_FIX_ALERTS_SQL)
    assert alerts.count() == alerts.select("repository_id", "hash").distinct().count()


def test_license_stream_equals_batch_labels(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    files, target = split_table(spark, folder, "blobs", scratch, parts=3)
    land(files[:1], target)
    out, ck = f"{scratch}/lic", f"{scratch}/lic_ck"
    blob_streams.streaming_license_detection(spark, f"{scratch}/src", out, ck, 1)
    land(files[1:], target)
    labels = blob_streams.streaming_license_detection(spark, f"{scratch}/src", out, ck, 1)
    batch = licenses.file_licenses(spark, History.load(spark, folder))
    assert labels.count() == batch.count()
    assert labels.exceptAll(batch).count() == 0
    assert labels.filter(F.col("license").isNull()).count() == 0
