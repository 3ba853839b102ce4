"""Laws that tie report forms to the long results they come from.

A wide (pivoted) table holds the same numbers as its long form, one row per
index key; the per-database repository counts add up to the labels listed per
repository.
"""

import pytest
from pyspark.sql import functions as F

from codetrail.plans import activity, databases, reports, syntax

WIDE = [
    (reports.commits_per_committer_month_wide, activity.commits_per_committer_month,
     ["repository_id", "committer_email"], "commits"),
    (reports.lang_project_commits_by_year_wide, activity.lang_project_commits_by_year,
     ["repository_id"], "commits"),
    (reports.database_use_by_language_wide, databases.database_use_by_language, ["lang"], "files"),
    (reports.varargs_per_project_year_wide, syntax.varargs_per_project_year, ["repository_id"], "varargs"),
]


@pytest.mark.parametrize("wide_fn,long_fn,index,value", WIDE, ids=lambda x: getattr(x, "__name__", None))
def test_wide_cells_sum_to_long_total(spark, sf001, wide_fn, long_fn, index, value):
    long = long_fn(spark, sf001)
    wide = wide_fn(spark, sf001)
    cells = [c for c in wide.columns if c not in index]
    long_total = long.agg(F.coalesce(F.sum(value), F.lit(0))).first()[0]
    total = {c: F.aggregate(F.map_values(c), F.lit(0).cast("long"), lambda a, b: a + b) if kind.startswith("map") else F.col(f"`{c}`")
             for c, kind in wide.dtypes if c in cells}
    sums = wide.agg(*[F.coalesce(F.sum(t), F.lit(0)) for t in total.values()]).first()
    wide_total = sum(sums)
    assert wide_total == long_total
    assert wide.count() == long.select(*index).distinct().count()
    assert wide.select(*index).distinct().count() == wide.count()


def test_projects_per_database_adds_up_to_labels_per_repository(spark, sf001):
    per_repo = databases.databases_per_project(spark, sf001)
    per_db = databases.projects_per_database(spark, sf001)
    listed = per_repo.agg(F.coalesce(F.sum(F.size("databases")), F.lit(0))).first()[0]
    counted = per_db.agg(F.coalesce(F.sum("repositories"), F.lit(0))).first()[0]
    assert listed == counted
    assert listed > 0
