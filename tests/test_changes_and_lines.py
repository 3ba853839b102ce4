"""Changes, lines and structure on random made-up histories, against plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from codetrail.functions.text import packed, unpacked
from codetrail.plans import coupling, lines, references, releases
from codetrail.sources import listings

import plain_history as plain
from random_history import history_of, random_rows

QUERIES = [lines.line_churn_per_month, lines.line_ownership_per_project, lines.fixes_adding_null_checks, coupling.co_changed_files,
           coupling.branch_conflicts, releases.changes_between_releases
           ]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return random_rows(request.param)


def found(df):
    got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_equals_plain_python(spark, rows, query):
    expected = getattr(plain, query.__name__)(plain.Plain(rows))
    assert expected and found(query(spark, history_of(spark, rows))) == expected


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_rows_give_no_rows(spark, query):
    assert query(spark, history_of(spark, dict.fromkeys(random_rows(1), []))).count() == 0


def test_groups_of_a_large_commit_pair_every_file_once(spark, rows):
    h = history_of(spark, rows)
    assert found(coupling.co_changed_files(spark, h, group=1)) == found(coupling.co_changed_files(spark, h))


def test_timeline_restores_every_tree(spark, rows, scratch):
    h = history_of(spark, rows)
    timeline = listings.file_timeline(spark, h, scratch)
    restored = found(listings.tree_of(timeline, spark.read.parquet(f"{scratch}/commits")))
    main = {c[2] for c in rows["commits"] if c[1] == plain.MAIN}
    assert restored == {r for r in rows["tree_entries"] if r[1] in main}
    assert timeline.count() < len(restored)


def test_refreshing_twice_changes_nothing(spark, rows, scratch):
    h = history_of(spark, rows)
    schema = "repository_id string, path string, blob_id string, lang string"
    listed = spark.createDataFrame([("host/r0", "new", "b1", None), ("host/r0", "new", "b1", None), ("host/new", "e", "zz", "Java")], schema)
    changes = found(listings.refresh_main_files(spark, h, listed, out=f"{scratch}/1"))
    tree = plain.Plain(rows).trees["host/r0", plain.Plain(rows).refs["host/r0", plain.MAIN]]
    assert changes == {("host/r0", "new", "added", None, "b1"), ("host/new", "e", "added", None, "zz"),
                       *(("host/r0", path, "deleted", blob, None) for path, (blob, _) in tree.items())}
    first = spark.read.parquet(f"{scratch}/1/files")
    assert ("zz",) in found(spark.read.parquet(f"{scratch}/1/to_fetch"))
    assert listings.refresh_main_files(spark, h, listed, first, f"{scratch}/2").count() == 0
    assert found(spark.read.parquet(f"{scratch}/2/files")) == found(first)


@pytest.mark.parametrize("query", [coupling.co_changed_files, lines.line_churn_per_month], ids=lambda q: q.__name__)
def test_trees_are_compared_once(spark, sf001, query):
    # the result is derived from stored changes, so no part of it compares the trees again
    assert not any("tree_entries" in file for file in query(spark, sf001).inputFiles())


def test_summary_reads_the_trees_once(spark, sf001):
    plan = references.repository_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("tree_entries.parquet") == 1


def test_packed_ids_are_short_and_restored(spark):
    texts = ["0123456789abcdef" * 2, "ABCD", "abc", "", "c1", "grün", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select("id", packed("id").alias("p"))
    assert [tuple(r) for r in rows.select("id", unpacked(F.col("p"))).collect()] == [(t, t) for t in texts]
    assert len(rows.first()["p"]) == 17
