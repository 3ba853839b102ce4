"""Ingest, integrity checks, merges and the resumable query set."""

import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from codetrail import schema as S
from codetrail import session
from codetrail.operators import navigation as nav
from codetrail.plans import databases, files, languages, licenses, query_set, references, reports
from codetrail.session import distinct_rows
from codetrail.sources import ingest, stores, views
from codetrail.sources.history import TABLE_NAMES, History, SchemaMismatch

from history_fixture import fixture_history, write_history


def test_ingest_twice_drops_nothing_more(spark, data_root, scratch):
    first = {r.table_name: r for r in ingest.ingest_history(spark, f"{data_root}/odd", f"{scratch}/a").collect()}
    assert first["commits"].duplicates_dropped > 0
    assert all(r.rows_read - r.rows_written == r.duplicates_dropped for r in first.values())
    second = ingest.ingest_history(spark, f"{scratch}/a", f"{scratch}/b").collect()
    assert all(r.duplicates_dropped == 0 for r in second)


def test_ingest_concurrently_gives_the_same_summary(spark, data_root, scratch):
    one = ingest.ingest_history(spark, f"{data_root}/odd", f"{scratch}/one").collect()
    many = ingest.ingest_history(spark, f"{data_root}/odd", f"{scratch}/many", concurrency=6).collect()
    assert [tuple(r) for r in many] == [tuple(r) for r in one]
    assert [r.table_name for r in many] == list(TABLE_NAMES)


def test_ingest_keeps_rows_that_differ_in_case_or_blanks(spark, scratch):
    h = fixture_history(spark)
    extra = spark.createDataFrame([("r1", "HEAD ", "c3"), ("r1", "head", "c3"), ("r1", "HEAD", "c3")], S.REFS)
    write_history(h.replace(refs=h.refs.unionByName(extra)), f"{scratch}/in")
    summary = {r.table_name: r for r in ingest.ingest_history(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert summary["refs"].rows_read == 8 and summary["refs"].duplicates_dropped == 1
    assert summary["repositories"].duplicates_dropped == 1


def test_schema_mismatch_fails_the_load(spark, scratch):
    h = fixture_history(spark)
    write_history(h, f"{scratch}/in")
    spark.createDataFrame([("x", 1, 2)], "blob_id string, content int, size long") \
        .write.mode("overwrite").parquet(f"{scratch}/in/blobs.parquet")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_history(spark, f"{scratch}/in", f"{scratch}/out")


def test_validate_finds_planted_violations(spark, scratch):
    h = fixture_history(spark)
    bad_nodes = spark.createDataFrame(
        [("bJ1", 20, 19, None, "X", None, [], []),      # last < pre
         ("zz", 0, 0, None, "X", None, [], []),          # unknown blob
         ("bJ1", 21, 21, 3, "X", None, [], [])],         # parent 3 does not contain 21
        S.NODES)
    bad_commit = spark.createDataFrame(
        [("r3", "refs/heads/master", "d1", 0, "other text", "Ann", "a@x", None, "Ann", "a@x", None, []),
         ("r3", "refs/heads/gap", "g1", 1, "m", "Ann", "a@x", None, "Ann", "a@x", None, [])], S.COMMITS)
    hist = h.replace(nodes=h.nodes.unionByName(bad_nodes), commits=h.commits.unionByName(bad_commit))
    got = dict(ingest.validate_history(spark, hist, f"{scratch}/v").collect())
    assert got["node_bad_interval"] == 2          # last < pre, and a parent not enclosing its child
    assert got["node_unknown_blob"] == 1
    assert got["commit_conflict"] == 1
    assert got["index_gap"] == 1
    assert got["ref_without_commit"] == 0
    assert spark.read.parquet(f"{scratch}/v/quarantine/node_unknown_blob").count() == 1
    conflict = spark.read.parquet(f"{scratch}/v/quarantine/commit_conflict").collect()
    assert {r.message for r in conflict} == {"FIX", "other text"}   # whole rows, one violation


def test_refs_merge_replaces_moved_and_deletes_missing(spark, scratch):
    target = f"{scratch}/refs"
    h = fixture_history(spark)
    stores.refs_upsert(spark, h, target)
    snapshot = spark.createDataFrame([("r1", "HEAD", "c2"), ("r1", "refs/heads/master", "c2")], S.REFS)
    merged = stores.refs_upsert(spark, h.replace(refs=snapshot), target)
    got = {(r.repository_id, r.name): r.hash for r in merged.collect()}
    assert got == {("r1", "HEAD"): "c2", ("r1", "refs/heads/master"): "c2",
                   ("r2", "refs/heads/master"): "c2", ("r3", "refs/heads/master"): "d1"}
    again = stores.refs_upsert(spark, h.replace(refs=snapshot), target)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_blob_store_is_insert_only_and_split_independent(spark, scratch):
    h = fixture_history(spark)
    one = f"{scratch}/one"
    stores.blob_store_merge(spark, h, one)
    changed = h.blobs.withColumn("content", F.lit(b"rewritten"))
    after = stores.blob_store_merge(spark, h.replace(blobs=changed), one)
    assert after.filter(F.col("content") == F.lit(b"rewritten")).count() == 0
    two = f"{scratch}/two"
    stores.blob_store_merge(spark, h.replace(blobs=h.blobs.filter("size < 11")), two)
    split = stores.blob_store_merge(spark, h, two)
    assert sorted(split.collect()) == sorted(after.collect())


def test_query_set_resumes_after_a_stop(spark, scratch):
    h = History.load(spark, write_history(fixture_history(spark), f"{scratch}/in"))
    calls = []

    def boom(spark_, source):
        calls.append("boom")
        raise RuntimeError("stopped")

    def counted(fn):
        def run(spark_, source):
            calls.append(fn.__name__)
            return fn(spark_, source)
        return run
    first = (("most_used_languages", counted(languages.most_used_languages)),
             ("commits_from_head", boom))
    with pytest.raises(RuntimeError):
        query_set.run_query_set(spark, h, f"{scratch}/qs", first)
    second = (("most_used_languages", counted(languages.most_used_languages)),
              ("commits_from_head", counted(references.commits_from_head)))
    summary = dict(query_set.run_query_set(spark, h, f"{scratch}/qs", second).collect())
    assert calls == ["most_used_languages", "boom", "commits_from_head"]
    assert summary == {"most_used_languages": 5, "commits_from_head": 3}


def test_query_set_run_concurrently_gives_the_same_summary(spark, scratch):
    h = History.load(spark, write_history(fixture_history(spark), f"{scratch}/in"))
    together = query_set.run_query_set(spark, h, f"{scratch}/together", concurrency=4).collect()
    assert [r[0] for r in together] == [name for name, _ in query_set.QUERY_SET]
    for name, count in together:
        assert count == dict(query_set.QUERY_SET)[name](spark, h).count(), name


def test_query_set_rows_equal_each_query(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    summary = dict(query_set.run_query_set(spark, folder, f"{scratch}/all").collect())
    assert set(summary) == {name for name, _ in query_set.QUERY_SET}
    h = History.load(spark, folder)
    for name, fn in query_set.QUERY_SET:
        assert summary[name] == fn(spark, h).count(), name


def joined_columns(df):
    """Names of the columns that enter a join somewhere in the plan."""
    names, todo = set(), [df._jdf.queryExecution().optimizedPlan()]
    while todo:
        node = todo.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            names |= {name.split("#")[0] for child in children for name in child.output().mkString(" ").split()}
        todo += children
    return names


@pytest.mark.parametrize("query", [databases.databases_per_project, licenses.most_used_licenses, databases.projects_per_database,
                                   databases.database_use_by_language, reports.database_use_by_language_wide])
def test_contents_are_labelled_before_they_are_joined(spark, sf0001, query):
    names = joined_columns(query(spark, sf0001))
    assert "blob_id" in names and "content" not in names


def test_entries_of_older_commits_are_left_out_where_they_are_read(spark, sf0001, monkeypatch):
    h = History.load(spark, sf0001)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        files = nav.main_files(h)
        assert "BroadcastHashJoin" in files._jdf.queryExecution().executedPlan().toString()
        found = sorted(files.collect(), key=str)
        monkeypatch.setattr(nav, "MOST_SENT", 0)
        assert found and sorted(nav.main_files(h).collect(), key=str) == found
    finally:
        spark.conf.set(limit, before)


def test_sound_rows_are_not_joined_with_other_tables(spark, sf0001):
    checks = ingest.integrity_checks(History.load(spark, sf0001))
    for name, table, other in (("entry_unknown_blob", "tree_entries", "blobs"), ("entry_unknown_commit", "tree_entries", "commits"), ("node_unknown_blob", "nodes", "blobs")):
        files = " ".join(checks[name].inputFiles())
        assert f"{table}.parquet" in files and f"{other}.parquet" not in files


def test_only_rows_that_repeat_are_compared(spark):
    once = spark.createDataFrame([(1, "a", None), (1, "a", ["x"]), (None, None, None), (2, "a", ["x"])], "n int, text string, list array<string>")
    assert "Aggregate" not in distinct_rows(once)._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(distinct_rows(once.union(once).union(once.limit(1))).collect(), key=str) == sorted(once.collect(), key=str)


def test_more_rows_are_counted_by_more_tasks(spark, monkeypatch):
    counted, stored = [], session.stored
    monkeypatch.setattr(session, "MOST_COUNTED", 10)
    monkeypatch.setattr(session, "stored", lambda df, job: counted.append(df.rdd.getNumPartitions()) or stored(df, job))
    for n in (30, 300):
        rows = spark.range(n).selectExpr("id div 2 as a", "if(id < 9, null, 'x') as b")
        assert sorted(distinct_rows(rows).collect(), key=str) == sorted(rows.distinct().collect(), key=str)
    assert counted == [4, 31]


def test_sound_commits_and_nodes_are_moved_no_more_than_needed(spark, sf0001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        checks = ingest.integrity_checks(History.load(spark, sf0001))
        for name in ("commit_conflict", "ref_without_commit"):
            # commits that can't matter are left out where they are read
            assert "BroadcastHashJoin" in checks[name]._jdf.queryExecution().executedPlan().toString(), name
    finally:
        spark.conf.set(limit, before)


def test_parents_in_other_blocks_are_found(spark, monkeypatch):
    monkeypatch.setattr(ingest, "DEFAULT_CHUNK", 4)
    nodes = [("a", 0, 20, None), ("a", 3, 9, 0), ("a", 9, 9, 3), ("a", 10, 10, 3), ("a", 11, 11, 2), ("b", 5, 5, 0), ("b", None, 3, 0), (None, 1, 1, 0)]
    rows = spark.createDataFrame(nodes, "blob_id string, pre int, last int, parent int")
    # outside its parent, without a node at the parent's place (twice), without a place, without a blob
    assert {tuple(r) for r in ingest._outside_parent(rows).collect()} == set(nodes[3:])


def test_file_view_halves_its_ids(spark, scratch):
    ids = [hashlib.sha1(str(n).encode()).hexdigest() for n in range(20_000)]
    entries = spark.createDataFrame([("r", commit, "f", "b", "C") for commit in ids], S.TREE_ENTRIES).coalesce(1)
    h = fixture_history(spark).replace(tree_entries=entries)
    assert sorted(r.commit_hash for r in views.file_view(spark, h, f"{scratch}/view").collect()) == sorted(ids)
    assert sum(p.stat().st_size for p in Path(scratch, "view").rglob("*.parquet")) < 30 * len(ids)


def test_unknown_licenses_are_not_joined(spark, sf0001):
    plan = licenses.license_files(h := History.load(spark, sf0001), nav.main_files(h))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter .*CASE WHEN", plan)


def test_trees_are_counted_by_short_ids(spark):
    h = fixture_history(spark)
    plan = files.blobs_per_commit(spark, h)._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in plan.split("Join LeftSemi")[1]
