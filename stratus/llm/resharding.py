"""Resharding of a table of texts by minimum-cost flow.

Bytes flow from the old shards to the new ones. A byte that stays costs nothing
and a byte that moves costs one, so the cheapest flow that fills every new
shard to its capacity moves the fewest bytes. All paths cost zero or one:
filling first what can stay, then the gaps from what is left over, takes the
shortest paths first, and no later path can improve on them.

Each transfer of the flow is a block of rows whose hashed keys follow each
other. So a few key bounds say where every row goes, and texts are read and
moved once. Shards that neither give nor take rows are not written again.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.ordered import running
from stratus.llm.tables import small, text_or_empty, written
from stratus.session import run_folder

#: Rows over this fraction of a shard are placed one by one; there are at most so many for each shard.
FINE = 256

#: Bytes counted for each row besides its text.
ROW_BYTES = 8

#: Bytes of text in one written file, about.
FILE_BYTES = 512 << 20

_FIRST = -(1 << 63)


def size_of(text_col: str) -> Column:
    return (F.octet_length(text_or_empty(text_col)) + ROW_BYTES).cast("long")


def key_of(id_col: str, text_col: str) -> Column:
    """Where a row lies in its shard: a number spread evenly. Rows equal in id and text share it."""
    return F.xxhash64(id_col, text_or_empty(text_col))


def stretch(key: str) -> Column:
    """One of 4096 stretches of the keys' range, in order."""
    return F.shiftright(key, 52)


def homes(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """The new shard that each old one lives on as: its own number if it has one, else the largest take what is free."""
    found = {label: int(label) for label in sizes if label.isdecimal() and str(int(label)) == label and int(label) < shards}
    free = [n for n in range(shards) if n not in found.values()]
    rest = sorted((label for label in sizes if label and label not in found), key=lambda label: (-sizes[label], label))
    return found | dict(zip(rest, free))


def fair_level(sizes: list[int], total: int, shards: int) -> float:
    """The size that shards can have in common; texts above it, given largest first, overfill a shard of their own."""
    for size in sizes:
        if size * shards <= total or shards == 1:
            break
        total, shards = total - size, shards - 1
    return total / shards


def place_large(rows: list[tuple[str, int, int]], home: dict[str, int], shards: int, level: float) -> tuple[list[int], list[int]]:
    """The new shard of each (old shard, key, size), largest first: its home while that has room, else the emptiest; and the bytes in each shard."""
    load, heap, to = [0] * shards, [(0, n) for n in range(shards)], []
    for label, _, size in rows:
        n = home.get(label)
        if n is None or load[n] + size > level:
            while load[heap[0][1]] != heap[0][0]:  # outdated
                heapq.heappop(heap)
            n = heap[0][1]
        load[n] += size
        heapq.heappush(heap, (load[n], n))
        to.append(n)
    return to, load


def room(load: list[int], more: int) -> list[int]:
    """How many of `more` bytes each shard takes so that all come as near to one level as they can."""
    order = sorted(range(len(load)), key=load.__getitem__)
    total, level = more, 0.0
    for count, n in enumerate(order, 1):
        total += load[n]
        level = total / count
        if count == len(order) or level <= load[order[count]]:
            break
    return [max(0, round(level - x)) for x in load]


def cheapest_flow(supplies: dict[str, int], capacities: list[int], home: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """For each old shard (bytes, new shard) in turn: what stays first, then what moves."""
    left = list(capacities)
    flow = {}
    for label, supply in supplies.items():
        n = home.get(label)
        stays = min(supply, left[n]) if n is not None else 0
        flow[label] = [(stays, n)] if stays else []
        if stays:
            left[n] -= stays
    to, last = 0, len(left) - 1
    for label, supply in supplies.items():
        over = supply - sum(x for x, _ in flow[label])
        while over:
            while to < last and not left[to]:
                to += 1
            part = over if to == last else min(over, left[to])  # the last shard also takes what rounding left
            flow[label].append((part, to))
            left[to] -= part
            over -= part
    return flow


def reshard(docs: DataFrame, old_col: str, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put the documents into `shards` shards of equal size, moving the fewest bytes, and return them with their `shard`.

    `old_col` names each row's old shard; rows where it is null are new and lie
    in none. It is left out, and a column `shard` of the documents is replaced.
    Shards that rows leave or enter are written, in a folder each, below the
    shared work folder; the others are read where they are. Sizes count the
    bytes of UTF-8 and 8 for each row. They come out equal up to a hundredth of
    a shard or the largest document. Rows equal in id and text stay together.

    Only the sizes of the old shards and the few largest rows reach the driver.
    """
    spark, kept = docs.sparkSession, [c for c in docs.columns if c.lower() not in ("shard", old_col.lower())]
    old, key = F.coalesce(F.col(old_col).cast("string"), F.lit("")), key_of(id_col, text_col)
    rows = written(docs.select(old.alias("old"), key.alias("key"), size_of(text_col).alias("size")).withColumn("stretch", stretch("key")), "row-sizes")
    sizes = {r["old"]: r["size"] for r in rows.groupBy("old").agg(F.sum("size").alias("size")).orderBy("old").collect()}
    total = sum(sizes.values())
    least = total // (shards * FINE)
    large = rows.where(F.col("size") > least).groupBy("old", "key").agg(F.sum("size").alias("size"))
    large = [tuple(r) for r in large.orderBy(F.desc("size"), "key", "old").collect()]

    home = homes(sizes, shards)
    large_to, load = place_large(large, home, shards, fair_level([size for *_, size in large], total, shards))
    for label, _, size in large:
        sizes[label] -= size
    flow = cheapest_flow(sizes, room(load, sum(sizes.values())), home)
    ways = [(label, n) for label, parts in flow.items() for _, n in parts] + [(row[0], n) for row, n in zip(large, large_to)]
    changed = {n for label, to in ways if to != home.get(label) for n in (to, home.get(label)) if n is not None}

    placed = docs.select(*(F.col(f"`{c}`") for c in kept), old.alias("_old"), key.alias("_key"))
    placed = placed.join(small(_bounds(rows.where(F.col("size") <= least), flow)), "_old", "left")
    placed = placed.join(F.broadcast(spark.createDataFrame([(*row[:2], n) for row, n in zip(large, large_to)], "_old string, _key long, _single int")), ["_old", "_key"], "left")
    block = F.element_at(F.filter("_blocks", lambda b: b["key"] <= F.col("_key")), -1)["shard"]
    placed = placed.withColumn("shard", F.coalesce("_single", block))

    path, files = run_folder(spark, "shards"), -(-total // (shards * FILE_BYTES)) or 1
    columns = [*(F.col(f"`{c}`") for c in kept), "shard"]
    moved = placed.where(F.col("shard").isin(*changed))
    moved.repartition("shard", F.pmod("_key", F.lit(files))).select(*columns).write.partitionBy("shard").parquet(path)
    out = spark.read.schema(moved.select(*columns).schema).parquet(path)
    return out if len(changed) == shards else out.unionByName(placed.where(~F.col("shard").isin(*changed)).select(*columns))


def _bounds(rows: DataFrame, flow: dict[str, list[tuple[int, int]]]) -> DataFrame:
    """`_old` and its `_blocks`: the least key of each transfer and the shard that it goes to."""
    spark = rows.sparkSession
    begins = [(label, [sum(x for x, _ in parts[:i]) for i in range(len(parts))]) for label, parts in flow.items() if len(parts) > 1]
    cut = written(rows.join(F.broadcast(spark.createDataFrame(begins, "old string, begins array<long>")), "old"), "divided-shards")
    cut = running(cut, "old", "stretch", [F.col("key")], {"upto": ("sum", F.col("size"))})
    part = F.size(F.filter("begins", lambda b: b <= F.col("upto") - F.col("size"))) - 1
    least = {(r["old"], r["part"]): r["key"] for r in cut.groupBy("old", part.alias("part")).agg(F.min("key").alias("key")).collect()}
    blocks = [(label, [(least[label, i] if i else _FIRST, n) for i, (_, n) in enumerate(parts) if not i or (label, i) in least]) for label, parts in flow.items()]
    return spark.createDataFrame(blocks, "_old string, _blocks array<struct<key: long, shard: int>>")


def listed(resharded: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's place: `id_col`, `size`, `text_crc32`, `shard` and `slot`, its number in the shard, from 0 without gaps."""
    crc = F.crc32(text_or_empty(text_col).cast("binary"))
    rows = written(resharded.select(F.col(id_col).alias("id"), size_of(text_col).alias("size"), crc.alias("text_crc32"), "shard", key_of(id_col, text_col).alias("key")).withColumn("stretch", stretch("key")), "listed-rows")
    rows = running(rows, "shard", "stretch", [F.col("key")], {"number": ("sum", F.lit(1).cast("long"))})
    return rows.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("number") - 1).alias("slot"))
