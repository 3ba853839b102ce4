"""The tables read from other Spark file formats give the same answers as Parquet."""

import pytest

from codetrail.plans import activity, languages, licenses, syntax
from codetrail.sources.history import TABLE_NAMES, History

QUERIES = [languages.most_used_languages, licenses.file_licenses, syntax.fields_per_project,
           activity.commits_per_month]


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_other_formats_answer_like_parquet(spark, sf0001, scratch, fmt):
    h = History.load(spark, sf0001)
    for name in TABLE_NAMES:
        h.table(name).write.format(fmt).save(f"{scratch}/{name}.{fmt}")
    # ORC keeps the declared types, so the strict schema check applies; JSON
    # stores no types and is read with the declared schema alone
    other = History.load(spark, scratch, fmt=fmt, strict=(fmt == "orc"))
    for query in QUERIES:
        want = sorted(map(tuple, query(spark, h).collect()))
        got = sorted(map(tuple, query(spark, other).collect()))
        assert got == want, query.__name__
        assert want
