"""Compare two stored runs of the query set row by row."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.plans.query_set import QUERY_SET, run_query_set
from codetrail.session import run_dir
from codetrail.sources import files as fs
from codetrail.sources.history import History

COMPARISON = "query string, rows_a long, rows_b long, only_a long, only_b long, seconds_a double, seconds_b double"


def row_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that one side has more often, with ``surplus``: how many more a has, negative where b has more.

    Nulls are equal to each other.  Both sides are counted in one aggregation, so
    equal rows meet once and a row repeated many times is added up before it moves.
    """
    if sorted(a.columns) != sorted(b.columns):
        raise ValueError(f"the runs have different columns: {a.columns} and {b.columns}")
    both = a.withColumn("surplus", F.lit(1)).unionByName(b.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("surplus").alias("surplus")).filter("surplus != 0")


def compare_runs(spark: SparkSession, run_a: str, run_b: str, out: str, query_set=QUERY_SET, concurrency: int = 4) -> DataFrame:
    """Compare two folders written by :func:`run_query_set`.

    The differing rows of each query go to ``<out>/<query>``.  One row per query:
    rows of either run, rows left over on either side when equal ones are paired,
    and running times (null for a run stopped before it noted them).  ``concurrency``
    queries are compared at once.
    """
    def seconds(run: str, name: str) -> float | None:
        folder = f"{run}/_seconds/{name}"
        return spark.read.parquet(folder).first()["seconds"] if fs.is_complete(spark, folder) else None

    def compare(name: str) -> tuple:
        a, b = (spark.read.parquet(f"{run}/{name}") for run in (run_a, run_b))
        row_differences(a, b).write.mode("errorifexists").parquet(f"{out}/{name}")
        left_over = [F.coalesce(F.sum(F.greatest(sign * F.col("surplus"), F.lit(0))), F.lit(0)) for sign in (1, -1)]
        return (name, a.count(), b.count(), *spark.read.parquet(f"{out}/{name}").agg(*left_over).first(),
                seconds(run_a, name), seconds(run_b, name))

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return spark.createDataFrame(list(pool.map(compare, [name for name, _ in query_set])), COMPARISON)


def compare_query_runs(spark: SparkSession, source, out: str | None = None, query_set=QUERY_SET) -> DataFrame:
    """What forks change in the answers: the query set run on all repositories and
    on those that are no forks, compared query by query.

    Both runs (``a``, ``b``) and the differing rows (``differences``) stay in ``out``.
    """
    out = (out or run_dir(spark, "compare_query_runs")).rstrip("/")
    h = History.of(spark, source)
    run_query_set(spark, h, f"{out}/a", query_set)
    run_query_set(spark, h.replace(repositories=h.repositories.filter("is_fork = false")), f"{out}/b", query_set)
    return compare_runs(spark, f"{out}/a", f"{out}/b", f"{out}/differences", query_set)
