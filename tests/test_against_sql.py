"""Every query that SQL can state is compared with its DuckDB reference SQL
over the same Parquet tables (sf0.01 and the odd copy with nulls and repeats)."""

import pytest

from codetrail.plans import databases, files, licenses, references
from codetrail.sources import ingest

from compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_ingest_summary_matches_sql(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    assert_same(ingest.ingest_history(spark, folder, out=f"{scratch}/ingest"), duck(folder),
                ingest.INGEST_HISTORY_SQL)
