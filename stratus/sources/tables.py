"""Reading landed tables with their declared schemas.

Every table is read with its schema from :mod:`stratus.schemas`, so a file
written with drifting types fails instead of silently changing a column.
Only the columns a query selects are decoded: Parquet column pruning and
filter pushdown apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas
from stratus.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` below ``root`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def once_per_seq(landed: DataFrame) -> DataFrame:
    """One row per landing.

    Rows landed twice share ``seq`` and are identical copies, so a plain
    ``distinct`` removes them. It plans as a hash aggregate with a map-side
    partial step, so copies inside one input split never reach the shuffle;
    a ``dropDuplicates(["seq"])`` would instead keep ``first()`` of every text
    column and fall back to a sort-based aggregate. The frame must still
    carry ``seq``, otherwise distinct landings could collapse.
    """
    if "seq" not in landed.columns:
        raise ValueError("once_per_seq needs the seq column")
    return landed.distinct()
