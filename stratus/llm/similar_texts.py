"""Groups of texts with similar word n-grams: a Jaccard join with prefix, length, positional and suffix filters.

Two sets with a Jaccard similarity of at least t share one of their first
(1 - t) * size + 1 n-grams in any order that all texts agree on. With the
rarest n-grams first, such prefixes seldom meet by chance. Texts that meet in
one are compared once.

A passage or a text copied thousands of times would make millions of such
pairs. As the result is groups, not pairs, some rounds first compare each text
with one promising partner, a hub of the n-grams they share; what is linked
then counts as one. The last round compares every pair still left between
different groups, so no link between groups is lost. Texts that meet in crowded
n-grams are compared there in blocks, whose rows grow with the texts, not with
their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm import words
from stratus.llm.graph import components
from stratus.llm.memos import make_room
from stratus.llm.tables import small, written

#: Rounds that link texts to hubs before all pairs that are left are compared: one at least, and at most so many.
HUB_ROUNDS = 3
#: Pairs left for each n-gram place at which the hub rounds end.
PAIRS_LEFT = 2
#: Hubs that a text tries in a round at most.
PARTNERS = 4

#: Frequent n-grams whose counts are known to all tasks when n-grams are ordered; the others count as rare.
#: This bounds the table sent to them to 8 MB. It changes how many pairs meet, never the result.
FREQUENT = 500_000

#: Texts that share one n-gram are divided into parts of about this many.
PART = 2_000

#: Texts that share an n-gram from which on they are compared in blocks, not as single pairs.
CROWD = 50

#: Texts and shingles of a block, about; two blocks are in memory at a time.
BLOCK, BLOCK_SHINGLES = 256, 1 << 20


def grams(text: str | None, n: int) -> np.ndarray:
    """The sorted set of a text's n-word shingles, as hashes; a shorter text is one shingle, an empty one none."""
    numbers = words.numbered(words.split(text, lower=True))
    return np.unique(words.runs(numbers, min(n, len(numbers)))) if len(numbers) else numbers


def set_name(found: np.ndarray) -> int:
    """One number for equal sets."""
    folded = np.array([np.bitwise_xor.reduce(words.mixed(found)), found.sum(), len(found)], np.uint64)
    return int(words.runs(folded, 3).view(np.int64)[0])


def sketch(found: np.ndarray) -> np.ndarray:
    """How many of a set's n-grams fall into each of some equal ranges of hashes, about four in each."""
    bits = max(4, (len(found) // 4).bit_length())
    return np.minimum(np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8)


def most_shared(x: np.ndarray, y: np.ndarray) -> int:
    """An upper bound of what two sets share: in each range, no more than the smaller side has."""
    x, y = (v.astype(np.int64).reshape(min(len(x), len(y)), -1) for v in (x, y))
    shared = np.minimum(x.sum(axis=1), y.sum(axis=1))
    full = (x == 255).any(axis=1) & (y == 255).any(axis=1)  # a full counter may stand for more
    return 1 << 62 if full.any() else int(shared.sum())


def _sets(n: int):
    """Each text's set by name, size and sketch; at the end of a batch, the n-grams that several of its texts have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        for b in batches:
            found = [grams(t.as_py(), n) for t in b.column("text")]
            names = [set_name(f) if len(f) else None for f in found]
            gram, count = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
            often = count > 1
            tail = [{"gram": int(g), "count": int(c)} for g, c in zip(gram[often].view(np.int64), count[often])]
            kind = pa.list_(pa.struct([("gram", pa.int64()), ("count", pa.int64())]))
            sketches = pa.array([*(sketch(f).tobytes() for f in found), None], pa.binary())
            columns = [pa.array([*b.column("key").to_pylist(), None], pa.int64()), pa.array([*names, None], pa.int64()), pa.array([*map(len, found), None], pa.int32()), sketches]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([None] * len(found) + [tail], kind)], ["key", "node", "size", "sketch", "often"])

    return run


def _prefixes(n: int, percent: int, frequent):
    """The rarest n-grams of each set with their places; very frequent ones are divided into parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for b in batches:
            out = []
            for text in b.column("text"):
                found = grams(text.as_py(), n)
                if not len(found):
                    continue
                name, size = set_name(found), len(found)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                count = np.where(known[at] == found, counts[at], 0)
                order = np.argsort(count, kind="stable")[: size + (-percent * size // 100) + 1]
                parts = count[order] // PART + 1
                part = np.where(parts > 1, name % parts, -1)
                out.append((found[order].view(np.int64), np.full(len(order), name), np.full(len(order), size, np.int32), np.arange(len(order), dtype=np.int32), part.astype(np.int32)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["gram", "node", "size", "place", "part"])

    return run


def _compare(percent: int, dtype: type, shared):
    """The pairs `a`, `b` for which `shared(x, y)` is enough for the similarity; sizes are `a_size` and `b_size`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            left, right = ([np.frombuffer(v.as_buffer(), dtype) for v in b.column(c)] for c in ("x", "y"))
            sizes = b.column("a_size").to_numpy() + b.column("b_size").to_numpy()
            keep = pa.array([(100 + percent) * shared(x, y) >= percent * size for x, y, size in zip(left, right, sizes)], pa.bool_())
            yield b.select(["a", "b", "a_size", "b_size"]).filter(keep)

    return run


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    return len(np.intersect1d(x, y, assume_unique=True))


def overlaps(sets: list[np.ndarray], chunk: int = 4_096) -> np.ndarray:
    """How many members every two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(common.sum()), chunk):
        part = slice(*np.searchsorted(column, (start, start + chunk)))
        has = np.zeros((len(sets), chunk), np.float32)
        has[owner[part], column[part] - start] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def _group_block(percent: int):
    """For texts of one or two blocks that link with any other of them: the least node that they reach there."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
        size, nodes = np.array([len(s) for s in sets]), rows["node"].to_numpy()
        linked = (100 + percent) * overlaps(sets) >= percent * (size[:, None] + size[None, :])
        np.fill_diagonal(linked, True)
        least, before = nodes, None
        while before is None or (least != before).any():
            before, least = least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        return pd.DataFrame({"a": nodes, "b": least})[nodes != least]

    return run


def similar_groups(df: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose sets of n-word shingles overlap by `percent` or more, and group what is linked.

    A-Z are lower-cased; words stand between ASCII white space. A text with
    fewer than `n` words is one shingle; one without words, or null, has none
    and links with nothing. Per row: `id_col`, `n_shingles` and `component_id`,
    the smallest id reachable by links. Rows that repeat an id are each linked
    by their own text. Shingles and sets are compared by 64-bit hashes.
    """
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("key", F.xxhash64("id", "text"))
    read = written(texts.select("key", "text").mapInArrow(_sets(n), "key long, node long, size int, sketch binary, often array<struct<gram:long,count:long>>"), "shingle-sets")
    sets = read.where("often is null").select("key", "node", "size")

    often = read.where("often is not null").select(F.inline("often")).groupBy("gram").agg(F.sum("count").alias("count"))
    top = often.orderBy(F.desc("count"), "gram").limit(FREQUENT).toPandas()
    known, order = np.unique(np.append(top["gram"].to_numpy(np.int64), 0).view(np.uint64), return_index=True)
    frequent = df.sparkSession.sparkContext.broadcast((known, np.append(top["count"].to_numpy(np.int64), 0)[order]))

    prefixes = texts.select("text").mapInArrow(_prefixes(n, percent, frequent), "gram long, node long, size int, place int, part int")
    meeting = Window.partitionBy("gram", "part")
    met = prefixes.withColumns({"least": F.min("node").over(meeting), "most": F.max("node").over(meeting)}).where("least < most or part >= 0")
    met = written(met.drop("least", "most").distinct(), "meeting-prefixes")

    sources = read.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.first("size").cast("long").alias("size"), F.first("sketch").alias("sketch"))
    sources = written(sources, "distinct-sets")

    def full_sets(nodes: DataFrame) -> DataFrame:
        """The shingles of distinct nodes, made anew from one text each."""
        chosen = small(written(sources.select("node", "key").join(nodes, "node"), "compared"))
        hashed = F.pandas_udf(lambda s: s.map(lambda t: grams(t, n).tobytes()), "binary")
        return written(texts.join(chosen, "key").select("node", hashed("text").alias("grams")), "compared-sets")

    def crowd_links(rows: DataFrame) -> DataFrame:
        """Links `a`, `b` that join up all similar texts of different groups that meet in the n-grams of `rows`.

        A text belongs to one block, by its most crowded n-gram. Blocks that
        meet in any n-gram are compared once, unless both lie in one group.
        """
        inside = F.col("row.group") == F.col("largest")
        home = F.max(F.struct("texts", "gram", inside.alias("inside"), "row.group", "row.size"))
        homes = rows.groupBy("row.node").agg(home.alias("home")).select("node", "home.*")
        loads = homes.groupBy("gram", "inside").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
        block = F.xxhash64("gram", "inside", F.pmod(F.xxhash64("node"), F.col("blocks")))
        placed = written(homes.join(loads, ["gram", "inside"]).select("node", block.alias("block"), F.when(F.col("inside"), F.col("group")).alias("whole")), "blocks")
        at = written(rows.select("gram", "row.node").join(placed, "node").select("gram", "block", "whole").distinct(), "meeting-blocks")
        met = at.toDF("gram", "low", "one").join(at.toDF("gram", "high", "other"), "gram").where("low <= high and coalesce(one <> other, true)").select("low", "high").distinct()
        members = met.withColumn("block", F.explode(F.array_distinct(F.array("low", "high")))).join(placed.select("block", "node"), "block")
        full = full_sets(placed.select("node"))
        return written(members.join(full, "node").select("low", "high", "node", "grams").groupBy("low", "high").applyInPandas(_group_block(percent), "a long, b long"), "links")

    def links(pairs: DataFrame) -> DataFrame:
        """The similar ones of distinct pairs `a`, `b`.

        The suffix filter compares sketches, a fraction of the sets' size. Only
        for pairs that pass it are the sets made, anew from one text each.
        """
        kept = "a long, b long, a_size long, b_size long"
        sketches = sources.select("node", "size", "sketch")
        pairs = pairs.join(sketches.toDF("a", "a_size", "x"), "a").join(sketches.toDF("b", "b_size", "y"), "b")
        pairs = written(pairs.mapInArrow(_compare(percent, np.uint8, most_shared), kept), "pairs")
        full = full_sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
        both = pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
        return written(both.mapInArrow(_compare(percent, np.uint64, _shared), kept).select("a", "b"), "links")

    def may_link(x: str, y: str) -> F.Column:
        """Length filter, and positional filter: what can still be shared from this n-gram's places on."""
        size, other, place, there = (F.col(f"{s}.{c}") for c in ("size", "place") for s in (x, y))
        most = F.least(place, there) + F.least(size - place, other - there)
        return (100 * F.least(size, other) >= percent * F.greatest(size, other)) & ((100 + percent) * most >= percent * (size + other))

    row, found, rows = F.struct("node", "size", "place", "group").alias("row"), None, met.withColumn("group", F.col("node"))
    for number in range(HUB_ROUNDS + 1):
        if found is not None:  # groups only grow, so n-grams of a single group need no other look
            rows = rows.select("gram", "row.node", "row.size", "row.place").join(small(labels), "node", "left").withColumn("group", F.coalesce("component", "node"))
        rows = rows.select("gram", row)
        sizes = rows.groupBy("gram", F.col("row.group").alias("group")).agg(F.count(F.lit(1)).alias("count"))
        per = sizes.groupBy("gram").agg(F.max(F.struct("count", "group"))["group"].alias("largest"), F.sum("count").alias("texts"), F.count(F.lit(1)).alias("groups"))
        rows = written(rows.join(per.where("groups > 1").drop("groups"), "gram"), "open-prefixes")
        outside, inside = rows.where("row.group <> largest").select("gram", "texts", F.col("row").alias("one")), rows.where("row.group = largest")
        left = rows.agg(F.count(F.lit(1)), F.sum(F.when(F.col("row.group") != F.col("largest"), F.col("texts")))).first()
        if number == HUB_ROUNDS or number and (left[1] or 0) <= PAIRS_LEFT * left[0]:
            break
        # texts outside an n-gram's largest group try a hub, drawn from that group anew each round
        hubs = inside.groupBy("gram").agg(F.min(F.struct(F.xxhash64("row.node", F.lit(number)).alias("draw"), "row"))["row"].alias("hub"))
        tried = outside.join(hubs, "gram").where(may_link("one", "hub")).groupBy(F.col("one.node").alias("a"), F.col("hub.node").alias("b")).count()
        best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("count"), "b"))), 1, PARTNERS)
        new = links(tried.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b")))
        found = new if found is None else found.unionByName(new)
        labels = written(components(found), "groups")

    # every pair left: who is outside an n-gram's largest group meets all others there
    crowded = crowd_links(rows.where(F.col("texts") > CROWD))
    outside, rows = outside.where(F.col("texts") <= CROWD), rows.where(F.col("texts") <= CROWD)
    once = (F.col("row.group") == F.col("largest")) | (F.col("one.node") < F.col("row.node"))
    pairs = outside.drop("texts").join(rows, "gram").where((F.col("one.group") != F.col("row.group")) & once & may_link("one", "row"))
    rest = links(pairs.select(F.least("one.node", "row.node").alias("a"), F.greatest("one.node", "row.node").alias("b")).distinct())
    labels = written(components(found.unionByName(rest).unionByName(crowded)), "groups")

    rows = written(texts.select("id", "key").join(sets.distinct(), "key").join(labels, "node", "left").withColumn("group", F.coalesce("component", "node")).select("id", "size", "group"), "grouped")
    least = rows.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return rows.join(least, "group", "left").select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
