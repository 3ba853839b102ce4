"""Results depend on the input only: not on earlier runs, and not on repeated rows."""

import datetime as dt

from pyspark.sql import functions as F

from codetrail.functions.text import author_identity
from codetrail.plans import files, languages
from codetrail.plans.query_set import run_query_set
from codetrail.sources.history import TABLE_NAMES, History
from codetrail.sources.stores import blob_store_merge
from codetrail.sources.views import file_view
from codetrail.streaming.commits import surviving_row_order


def same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_repeated_tree_entries_change_nothing(spark, sf0001, scratch):
    h = History.load(spark, sf0001)
    twice = h.replace(tree_entries=h.tree_entries.unionAll(h.tree_entries))
    for query in (languages.most_used_languages, files.last_blobs_non_forks, files.file_changes_per_commit):
        same(query(spark, h), query(spark, twice))
    assert file_view(spark, twice, f"{scratch}/a").count() == h.tree_entries.distinct().count()


def test_a_view_forgets_languages_that_are_gone(spark, sf0001, scratch):
    h = History.load(spark, sf0001)
    file_view(spark, h, f"{scratch}/view")
    left = h.replace(tree_entries=h.tree_entries.filter("lang = 'Java'"))
    assert {r.lang for r in file_view(spark, left, f"{scratch}/view").select("lang").distinct().collect()} <= {"Java"}
    assert file_view(spark, h.replace(tree_entries=h.tree_entries.limit(0)), f"{scratch}/none").count() == 0


def test_query_set_sees_changed_tables(spark, sf0001, scratch):
    only = (("most_used_languages", languages.most_used_languages),)
    h = History.load(spark, sf0001)
    for keep in (h.tree_entries, h.tree_entries.limit(0)):
        for name in TABLE_NAMES:
            table = keep if name == "tree_entries" else h.table(name)
            table.write.mode("overwrite").parquet(f"{scratch}/tables/{name}.parquet")
        rows = run_query_set(spark, f"{scratch}/tables", query_set=only).first().rows
        assert rows == languages.most_used_languages(spark, f"{scratch}/tables").count()


def test_blob_store_needs_no_marker(spark, sf0001, scratch):
    marker = "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(marker.removeprefix("spark.hadoop."), "false")
    try:
        first = blob_store_merge(spark, sf0001, f"{scratch}/store").count()
        assert blob_store_merge(spark, sf0001, f"{scratch}/store").count() == first
    finally:
        spark.conf.unset(marker.removeprefix("spark.hadoop."))


def test_a_commit_without_date_never_survives_one_with_a_date(spark):
    rows = spark.createDataFrame([(None, 5, "a"), (dt.datetime(2012, 1, 1), None, "b"), (dt.datetime(2012, 1, 1), 1, "c")],
                                 "committer_date timestamp, index int, message string")
    assert rows.agg(F.min_by("message", surviving_row_order())).first()[0] == "c"


def test_identity_ignores_any_outer_white_space(spark):
    assert spark.createDataFrame([("\t A@x.org \n",)], "e string").select(author_identity("e")).first()[0] == "a@x.org"
