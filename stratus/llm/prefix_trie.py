"""The trie of all conversations' beginnings, with count-min screening.

A prefix is known by a 128-bit digest of its turns. A count-min sketch of all
digests tells which prefixes surely belong to one conversation: the sketch
never counts too little, so an estimate of one proves it. Such tails are
finished where they lie. Only prefixes that may be shared are shuffled and
counted exactly, whatever the sketch believed of them.

Everything about a subtree is a sum over the conversations that pass through
its top, so no step walks the trie level by level. For this, each node is owned
by its smallest member. A conversation owns the nodes of its path from some
depth on, and nothing above that depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from stratus.llm.ordered import running
from stratus.llm.tables import text_or_empty, written

#: Turn numbers that one window spans; longer conversations are put together from such stretches.
STRETCH = 1000

#: Cells of a sketch row are at most two to this power, which bounds what is broadcast to 32 MB.
MOST_BITS = 27

#: Bits in one bitmap of Spark's bitmap functions.
_BITMAP = 32_768

#: Conversation ids that are joined into one text at a time before hashing.
IDS = 4096

#: Nodes with more child paths than one in so many are joined by broadcast; there can be no more of them than this.
HOT_PARENTS = 50_000

_NODE = ["depth", "a", "b"]


def prefixes(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row for each beginning of each conversation: its digest `a`, `b`, its parent's `pa`, `pb`, and the code points `before` its last turn."""
    text, role = text_or_empty(text_col), text_or_empty(role_col)
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.floor(F.col(turn_col) / STRETCH), F.lit(-(1 << 62))).alias("stretch"),
        F.struct(role, F.left(text, F.lit(100)), F.xxhash64(text)).alias("tie"),
        F.xxhash64(role, text).alias("h"),
        F.xxhash64(F.lit("second"), role, text).alias("i"),
        F.length(text).cast("long").alias("chars"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("tie")]
    rows = written(rows, "turns")
    rows = written(running(rows, "conv", "stretch", order, {"depth": ("sum", F.lit(1).cast("long")), "upto": ("sum", F.col("chars"))}), "placed-turns")
    rows = rows.withColumns({"h": F.xxhash64("depth", "h"), "i": F.xxhash64("depth", "i")})
    rows = running(rows, "conv", "stretch", [F.col("depth")], {"a": ("xor", F.col("h")), "b": ("xor", F.col("i"))})
    parent = {"pa": F.col("a").bitwiseXOR(F.col("h")), "pb": F.col("b").bitwiseXOR(F.col("i"))}
    rows = rows.select("conv", *_NODE, *(c.alias(n) for n, c in parent.items()), (F.col("upto") - F.col("chars")).alias("before"), F.col("depth_all").alias("turns"), F.col("upto_all").alias("total"))
    zero = F.lit(0).cast("long")
    root = {c: zero for c in ("depth", "a", "b", "pa", "pb", "before")}
    out = rows.unionByName(rows.where("depth = 1").withColumns(root))
    if conversations is not None:
        ids = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")).distinct()
        silent = ids.join(rows.where("depth = 1").select("conv"), "conv", "left_anti")
        out = out.unionByName(silent.withColumns({**root, "turns": zero, "total": zero}))
    return out


def _screen(rows: DataFrame) -> tuple[Column, Column]:
    """Whether a row's prefix, and its parent, surely belong to one conversation.

    The sketch has two rows of cells. As all that matters is whether a cell was
    met more than once, one bit for each cell is kept.
    """
    bits = min(MOST_BITS, max(15, (8 * rows.count()).bit_length()))
    cell = lambda i, *digest: F.pmod(F.xxhash64(F.lit(i), *digest), F.lit(1 << bits))
    met = rows.where("depth > 0").select(F.posexplode(F.array(cell(0, *_NODE), cell(1, *_NODE))).alias("row", "cell"))
    number = F.col("cell") + 1  # Spark's bitmap functions count from one
    several = met.groupBy("row", "cell").count().where("count > 1").groupBy("row", F.bitmap_bucket_number(number).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    sketch = np.zeros((2, 1 << bits >> 3), np.uint8)
    for r in several.toLocalIterator():
        start = (r["bucket"] - 1) * _BITMAP // 8
        sketch[r["row"], start : start + _BITMAP // 8] = np.frombuffer(r["bits"], np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(sketch)

    @F.pandas_udf(BooleanType())
    def single(first: pd.Series, second: pd.Series) -> pd.Series:
        met = [sent.value[i, c >> 3] >> (c & 7).astype(np.uint8) & 1 for i, c in enumerate((first.to_numpy(), second.to_numpy()))]
        return pd.Series((met[0] & met[1]) == 0)

    parent = [F.col("depth") - 1, F.col("pa"), F.col("pb")]
    return (F.col("depth") > 0) & single(cell(0, *_NODE), cell(1, *_NODE)), (F.col("depth") > 1) & single(cell(0, *parent), cell(1, *parent))


def _ends(shared: DataFrame) -> DataFrame:
    """The digest of the ids of the conversations that end at each node, in ascending order.

    Ids are joined in stretches of the number line first, so that a node where
    very many conversations end reaches its task as a few long texts, one at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    blocks = shared.where("depth = turns").groupBy(*_NODE, F.floor(F.col("conv") / IDS).alias("block")).agg(ids.alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for depth, a, b, ids in zip(batch["depth"], batch["a"], batch["b"], batch["ids"]):
                if node == (depth, a, b):
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*_NODE, "ends"])
        if node is not None:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*_NODE, "ends"])

    return blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").mapInPandas(digests, "depth long, a long, b long, ends string")


def _with_parents(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """`children` with the owner of each one's parent. Parents of very many are joined by broadcast."""
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = max(1000, children.count() // HOT_PARENTS)
    keys = ["depth", "pa", "pb"]
    hot, cold = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children")), parents.where(F.col("n_children") <= many).drop("n_children")
    return children.join(hot, keys).unionByName(children.join(hot, keys, "left_anti").join(cold, keys))


def build(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct beginning (role and text of the first `depth` turns) of the conversations.

    `conv_id` is the smallest conversation that begins so, `parent_conv_id` that
    of the beginning one turn shorter (null for the root, which has depth 0),
    `n_convs` the number of conversations, `n_children` and `n_leaves` the
    distinct continuations by one turn and the childless nodes below or at the
    node. `saved_tokens` counts the code points that need no second pass if
    every node's last turn is processed once, over the subtree. `ends_sha256` is
    the digest of the ids of the conversations that end here, ascending, joined
    by commas.

    Turns are ordered by number, null first; equal numbers by role and text.
    Null roles and texts are empty. Turns without a conversation id belong to no
    conversation. `conversations` names ids that count even if they have no
    turns. Ids are integers. Without conversations there are no nodes.
    """
    rows = written(prefixes(turns, conversations, conv_col, turn_col, role_col, text_col), "prefixes")
    own, parent = _screen(rows)
    rows = written(rows.withColumns({"single": own, "single_parent": parent}), "screened-prefixes")
    shared, alone = rows.where("not single"), rows.where("single")

    exact = shared.groupBy(*_NODE).agg(F.min(F.struct("conv", "before")).alias("owner"), F.max("turns").alias("longest"))
    owned = exact.select("owner.conv", "depth", "owner.before", (F.col("longest") == F.col("depth")).alias("leaf"))
    owned = owned.unionByName(alone.where("not single_parent or depth = turns").select("conv", "depth", "before", (F.col("depth") == F.col("turns")).alias("leaf")))
    owners = owned.groupBy("conv").agg(F.min(F.struct("depth", "before")).alias("first"), F.max("leaf").alias("leaf"))

    passing = shared.join(owners, "conv", "left").withColumns({"since": F.coalesce("first.depth", F.col("turns") + 1), "kept": F.coalesce("first.before", "total")})
    count = lambda condition: F.sum(F.coalesce(condition, F.lit(False)).cast("long"))
    nodes = passing.groupBy(*_NODE).agg(
        F.min(F.struct("conv", "since", "pa", "pb")).alias("top"),
        F.count(F.lit(1)).alias("n_convs"),
        count((F.col("since") <= F.col("depth") + 1) & (F.col("depth") < F.col("turns"))).alias("n_children"),
        count(F.col("leaf")).alias("n_leaves"),
        F.sum(F.greatest(F.col("kept") - F.col("before"), F.lit(0))).alias("saved_tokens"),
    )
    nodes = written(nodes.join(_ends(shared), _NODE, "left").select(*_NODE, "top.pa", "top.pb", F.col("top.conv").alias("conv_id"), "top.since", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"), "shared-nodes")

    tails = alone.select(
        *_NODE,
        "pa",
        "pb",
        F.col("conv").alias("conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("turns")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("depth") == F.col("turns"), F.sha2(F.col("conv").cast("string"), 256)).alias("ends"),
        "single_parent",
    )
    inner = nodes.where("depth > since").drop("since").unionByName(tails.where("single_parent").drop("single_parent")).withColumn("parent_conv_id", F.col("conv_id"))
    first = nodes.where("depth = since and depth > 0").drop("since").unionByName(tails.where("not single_parent").drop("single_parent"))
    root = nodes.where("depth = 0").drop("since").withColumn("parent_conv_id", F.lit(None).cast("long"))
    out = inner.unionByName(_with_parents(first, nodes)).unionByName(root)
    ends = F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
