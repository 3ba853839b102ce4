"""Long-to-wide pivots.

Queries return long form (one row per key and pivot value), which scales with
any number of values.  ``wide`` turns a long result into one row per key: with
a fixed list of values (months 1..12) a column for each, otherwise one map
column, which needs no knowledge of the values and has no largest number of
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide(long: DataFrame, index: list[str], column: str, value: str, values: list | None = None) -> DataFrame:
    """One row per ``index`` key.  A cell is the ``value`` of that pair; an absent
    pair is null, or missing from the map ``<value>_by_<column>``."""
    if values is not None:
        return long.groupBy(*index).pivot(column, values).agg(F.first(value))
    pairs = F.array_sort(F.collect_list(F.struct(column, value)))
    return long.filter(F.col(column).isNotNull()).groupBy(*index).agg(F.map_from_entries(pairs).alias(f"{value}_by_{column}"))
