"""Connected components of a large graph, with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (the least node that it reaches) for every node of the edges `a`, `b`.

    Each round first links a node's larger neighbours to the least node around
    it, then its smaller ones. The graph turns into stars after a number of
    rounds that grows with the logarithm of its size. A node's neighbours are
    never gathered: minima are aggregated, then joined to the edges.
    """
    now = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = written(small.unionByName(least.withColumnRenamed("least", "b")).where("a <> b").distinct(), "edges")
