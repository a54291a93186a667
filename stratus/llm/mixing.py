"""Mixing sources to target weights with pivotal dependent rounding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from stratus.llm.tables import WORD, text_or_empty, with_row_key, written

#: Weights given to the sources in order, repeating.
WEIGHTS = (5, 2, 1)

#: Times that a document may be taken at most.
MOST_COPIES = 3

#: Documents, or residuals, that one task rounds together.
GROUP = 4096


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """`source`, `source_size`, `rows` and `target` of each source.

    The sources, in code-point order with null last, share the total size by
    weight. A target stops at `most` times the source's size and the excess is
    shared anew, which comes to one level L with target = min(most * size,
    L * weight). L follows from the sources ordered by the level at which each
    stops. Only this table, one row per source, is sorted as a whole.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    per = per.withColumn("weight", weight.cast("double")).withColumn("stops", most * F.col("source_size") / F.col("weight"))
    before = Window.orderBy("stops", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    per = per.withColumn("level", F.when(level <= F.col("stops"), level))
    # the first level that stops no source after it is the right one
    first = F.min(F.when(F.col("level").isNotNull(), F.struct("stops", "level"))).over(everything)["level"]
    target = F.least((most * F.col("source_size")).cast("double"), F.coalesce(first, F.lit(0.0)) * F.col("weight"))
    return per.select("source", "source_size", "rows", target.alias("target"))


def pivot(sizes: list[int], shares: list[float], draws: list[float]) -> tuple[list[int | None], int | None, float]:
    """Round shares to 0 or 1 in pairs, without changing the sum of size * share.

    Of two open units, one gives mass to the other until a share is 0 or 1.
    Which one gives is drawn so that each unit's expected share stays. At most
    one unit stays open: returned are the decisions (None for it), its number
    and its share.
    """
    taken: list[int | None] = [None] * len(sizes)
    held, p = None, 0.0
    for i, (size, q) in enumerate(zip(sizes, shares)):
        if held is not None and 0 < q < 1:
            a = sizes[held]
            up, down = min((1 - p) * a, q * size), min(p * a, (1 - q) * size)
            moved = up if draws[i] * (up + down) < down else -down
            p, q = p + moved / a, q - moved / size
            p, q = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (p, q))
            if p in (0, 1):
                taken[held], held = int(p), None
        if q in (0, 1):
            taken[i] = int(q)
        elif held is None:
            held, p = i, q
        else:  # both still open by less than rounding can tell
            taken[i] = int(q >= 0.5)
    return taken, held, p


def mix(df: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, so that each source's words come near its target.

    Per row: `id_col`, `size` in words (0 for null), its source's `source_size`
    and `target`, `copies` (0 to `most`) and `taken` = size * copies. A source
    misses its target by half its last open document at most. Draws come from
    the ids, or from the rows' places in their files where ids are null or
    repeated, so reruns agree. Null is a source like others.
    """
    df, key = with_row_key(df, id_col)
    read = df.select(F.col(id_col).alias("id"), F.col(key).alias("key"), F.col(source_col).cast("string").alias("source"), F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size"))
    sizes = written(read, "sizes")
    per = targets(sizes, weights, most).withColumnRenamed("source", "named")
    rows = sizes.join(per, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumns({"whole": F.floor(rate), "share": rate - F.floor(rate), "groups": F.ceil(F.col("rows") / GROUP)}).withColumn("bucket", F.pmod(F.xxhash64("key"), F.col("groups")))

    schema = StructType([sizes.schema["id"], sizes.schema["key"], StructField("source", StringType()), *(StructField(c, LongType()) for c in ("size", "source_size", "whole", "groups", "bucket", "copies"))])
    schema = schema.add("target", "double").add("share", "double")

    def reduce(last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "draw"], ascending=[False, True], kind="stable").reset_index(drop=True)
            taken, held, p = pivot(group["size"].tolist(), group["share"].where(group["size"] > 0, 0.0).tolist(), group["draw"].tolist())
            if held is not None:
                group.loc[held, "share"] = p
                taken[held] = int(p >= 0.5) if last else None
            copies = pd.array(taken, dtype="Int64") + group["whole"].astype("Int64")
            return group.assign(copies=copies)[schema.names]

        return run

    most_groups = per.agg(F.max(F.ceil(F.col("rows") / GROUP))).first()[0] or 1
    decided, level = [], 0
    while True:
        last = most_groups <= 1
        draw = F.pmod(F.xxhash64("key", F.lit(level)), F.lit(1 << 40)) / float(1 << 40)
        rows = written(rows.withColumn("draw", draw).groupBy("source", "bucket").applyInPandas(reduce(last), schema), "rounded")
        decided.append(rows.where("copies is not null"))
        if last:
            break
        level, most_groups = level + 1, -(-most_groups // GROUP)
        rows = rows.where("copies is null").withColumns({"bucket": F.floor(F.col("bucket") / GROUP)})
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
