"""Runs of the query set compared with each other."""

from collections import Counter

import pytest

from codetrail.plans import comparison, languages, references

from random_history import history_of, random_rows

SET = (("most_used_languages", languages.most_used_languages), ("commits_from_head", references.commits_from_head),
       ("projects_multi_language", languages.projects_multi_language))


def test_surplus_counts_repeated_and_null_rows(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, ["x"]), (3, [])], "n int, t array<string>")
    b = spark.createDataFrame([(None, 1), (["x"], 2), (["x"], 2), (["X"], 2)], "t array<string>, n int")
    found = {(r.n, None if r.t is None else tuple(r.t)): r.surplus for r in comparison.row_differences(a, b).collect()}
    assert found == {(1, None): 1, (2, ("x",)): -1, (2, ("X",)): -1, (3, ()): 1}
    with pytest.raises(ValueError):
        comparison.row_differences(a, b.drop("t"))


def test_forks_are_what_differs(spark, scratch):
    rows = random_rows(1)
    h = history_of(spark, rows | {"repositories": [(repo, urls, repo == "host/r1") for repo, urls, _ in rows["repositories"]]})
    rows = {r.query: r for r in comparison.compare_query_runs(spark, h, scratch, SET).collect()}
    assert list(rows) == [name for name, _ in SET]
    without = h.replace(repositories=h.repositories.filter("is_fork = false"))
    for name, query in SET:
        a, b = (Counter(map(repr, query(spark, tables).collect())) for tables in (h, without))
        r = rows[name]
        assert (r.rows_a, r.rows_b, r.only_a, r.only_b) == (a.total(), b.total(), (a - b).total(), (b - a).total())
        assert r.seconds_a > 0 and r.seconds_b > 0
    assert any(r.only_a for r in rows.values())
    again = comparison.compare_runs(spark, f"{scratch}/a", f"{scratch}/a", f"{scratch}/same", SET).collect()
    assert {(r.only_a, r.only_b) for r in again} == {(0, 0)}
