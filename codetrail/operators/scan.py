"""Ordered running aggregates within a group, split into bounded chunks.

A running maximum or sum over the nodes of a blob in document order answers
interval questions ("is this node inside some selected node?", "how many
nodes enclose it?") without pairing nodes.  A plain window puts one whole
group into one task; here the ordered position is cut into chunks of
``chunk`` positions, each chunk is scanned by its own window, and the total of
all earlier chunks is carried in from a small per-chunk table.  A group of any
size is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def exclusive_running(df: DataFrame, group: str, position: str, order: list[str],
                      value: str, out: str, how: str = "max",
                      chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out`` = max or sum of ``value`` over the rows strictly before each row.

    Rows are ordered by ``order`` within ``group``; ``position`` is an integer
    column that never decreases along that order (it picks the chunk).  Null
    values are ignored; with no earlier value ``out`` is null (max) or 0 (sum).
    """
    agg = F.max if how == "max" else F.sum
    ck = "__chunk"
    df = df.withColumn(ck, F.floor(F.col(position) / F.lit(chunk)).cast("long"))

    per_chunk = df.groupBy(group, ck).agg(agg(value).alias("__chunk_total"))
    earlier = Window.partitionBy(group).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(group, ck, agg("__chunk_total").over(earlier).alias("__carried"))

    inside = Window.partitionBy(group, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__inside", agg(value).over(inside)).join(carried, [group, ck], "left")
    if how == "max":
        result = F.greatest("__carried", "__inside")
    else:
        result = F.coalesce("__carried", F.lit(0)) + F.coalesce("__inside", F.lit(0))
    return df.withColumn(out, result).drop(ck, "__inside", "__carried")
