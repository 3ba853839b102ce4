"""Connected components by alternating large-star and small-star rounds.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Neighbours are only ever reduced to their minimum, never listed, so a vertex
with very many edges needs no more memory than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrail.llm.texts import written


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """Vertex ``v`` and ``root``, the smallest vertex connected to it.

    ``edges`` has columns a and b of one orderable type; direction, loops and
    repeats don't matter.  Vertices without an edge to another are left out,
    and an empty edge table gives an empty result.
    """
    def downward(pairs: DataFrame) -> DataFrame:
        return (pairs.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    stars, before = written(downward(edges.select("a", "b")), "components"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before or not state[0]:
            return (stars.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "v")
                    .unionByName(stars.select(F.col("b").alias("v"), F.col("b").alias("root")).distinct()))
        before = state
        # large star: larger neighbours of a vertex move to the smallest vertex around it
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.filter("b > a").join(_smallest_neighbour(both), "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        large = written(downward(large), "components")
        # small star: a vertex and its smaller neighbours move to the smallest of these
        low = _smallest_neighbour(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))))
        stars = written(downward(small), "components")
