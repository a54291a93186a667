"""Running totals in groups that may be larger than one task should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.tables import small

#: How the totals of two stretches of rows combine.
_JOINED = {"sum": (F.sum, lambda a, b: a + b), "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def running(rows: DataFrame, group: str, block: str, order: list[Column], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """`rows` with running totals inside each group, and the whole group's totals as `<name>_all`.

    `totals` names each total with "sum" or "xor" and the column that it
    gathers. `block` cuts a group into stretches that follow each other in the
    order: windows run inside a block only, and what lies before a block is
    added from a table of the blocks' totals. Group and block are never null.
    """
    inside = Window.partitionBy(group, block)
    upto = inside.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    blocks = rows.groupBy(group, block).agg(*(_JOINED[how][0](c).alias(name) for name, (how, c) in totals.items()))
    whole = Window.partitionBy(group)
    before = whole.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    several = blocks.select(
        group,
        block,
        F.count(F.lit(1)).over(whole).alias("_blocks"),
        *(_JOINED[how][0](name).over(before).alias(f"_{name}_before") for name, (how, _) in totals.items()),
        *(_JOINED[how][0](name).over(whole).alias(f"_{name}_all") for name, (how, _) in totals.items()),
    ).where("_blocks > 1")
    out = rows.select("*", *(f(c).over(w).alias(name + end) for name, (how, c) in totals.items() for f in [_JOINED[how][0]] for w, end in ((upto, ""), (inside, "_all"))))
    out = out.join(small(several), [group, block], "left")
    done = {name: _JOINED[how][1](F.col(name), F.coalesce(f"_{name}_before", F.lit(0))) for name, (how, _) in totals.items()}
    done |= {f"{name}_all": F.coalesce(f"_{name}_all", f"{name}_all") for name in totals}
    return out.withColumns(done).select(*rows.columns, *done)
