"""Consecutive-value pairs within a group, without one task per group.

A window ordered over a whole group (one provider and city, say) sends the
whole group to one task; a city holding a large share of the rows would
then hold a large share of the work. Here each group is split into day
buckets: pairs inside a bucket come from a window over ``(group, bucket)``,
and the pair that crosses from one non-empty bucket to the next comes from
a second window over per-bucket summaries (one row per group and day).
Together they are exactly the consecutive pairs of the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def day_bucket(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(DAY_SECONDS))


def consecutive_pairs(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """``group`` columns, ``prev`` and ``next``: each pair of consecutive values of
    ``value`` (a timestamp) within a group, in ascending order. Equal values
    form pairs too."""
    b = df.select(*group, F.col(value).alias("_v")).withColumn("_b", day_bucket(F.col("_v")))
    inner_w = Window.partitionBy(*group, "_b").orderBy("_v")
    inner = (
        b.select(*group, F.lag("_v").over(inner_w).alias("prev"), F.col("_v").alias("next"))
        .where(F.col("prev").isNotNull())
    )
    summary = b.groupBy(*group, "_b").agg(F.min("_v").alias("_first"), F.max("_v").alias("_last"))
    outer_w = Window.partitionBy(*group).orderBy("_b")
    outer = (
        summary.select(*group, F.lag("_last").over(outer_w).alias("prev"), F.col("_first").alias("next"))
        .where(F.col("prev").isNotNull())
    )
    return inner.unionByName(outer)
