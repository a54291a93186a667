"""Near-duplicate embeddings by cross-polytope hashing.

Each table rotates the unit vectors at random, with sign flips and fast
Hadamard transforms, and hashes a vector to the nearest vertices of the
cross-polytope, that is, to its largest coordinates. Several probes put it
into the next-nearest buckets too. Vectors that share a bucket are compared
exactly, in blocks, and each pair counts in one of its common buckets only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.graph import components
from stratus.llm.tables import written

#: Hash tables, rotations whose vertices make up one bucket, and buckets per vector and table.
TABLES, ROTATIONS, PROBES = 8, 3, 6
#: Vectors of a bucket that are compared with as many others at a time.
BLOCK = 256
#: Rows that one task call compares, about.
PACK = 16_384


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, in n log n steps; the width is a power of 2."""
    width, step = x.shape[1], 1
    while step < width:
        pairs = x.reshape(len(x), width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x


def buckets(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """PROBES bucket numbers in each of TABLES tables for every unit vector: rows, tables, probes."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, ROTATIONS, 3, width))
    ranks = np.array(sorted(product(range(3), repeat=ROTATIONS), key=sum)[: 1 + 3 * ROTATIONS + 3])
    out = np.empty((len(vectors), TABLES, PROBES), np.int64)
    for t in range(TABLES):
        vertex, loss = [], []
        for r in range(ROTATIONS):
            turned = padded
            for flips in signs[t, r]:
                turned = hadamard(turned * flips)
            size = np.abs(turned)
            top = np.argsort(-size, axis=1, kind="stable")[:, :3] if width > 2 else np.argsort(-size, axis=1, kind="stable")[:, [0, 1, 1]]
            best = np.take_along_axis(size, top, 1)
            vertex.append(2 * top + (np.take_along_axis(turned, top, 1) < 0))
            loss.append((best[:, :1] - best) / best[:, :1])
        # probes: the combinations of near vertices that lose least
        lost = sum(loss[r][:, ranks[:, r]] ** 2 for r in range(ROTATIONS))
        code = np.full(lost.shape, t, np.int64)
        for r in range(ROTATIONS):
            code = code * (2 * width) + vertex[r][:, ranks[:, r]]
        out[:, t] = np.take_along_axis(code, np.argsort(lost, axis=1, kind="stable")[:, :PROBES], 1)
    return out


def unit(embedding) -> np.ndarray | None:
    """The vector with length 1 in double precision; None if it is null, zero, or has a null or non-finite part."""
    if embedding is None or not len(embedding):
        return None
    v = np.array([np.nan if x is None else x for x in embedding], np.float64)
    if not np.isfinite(v).all() or not v.any():
        return None
    v = v / np.abs(v).max()
    return v / np.linalg.norm(v)


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors with their buckets; what can't link is left out."""
    for b in batches:
        units = [unit(v) for v in b["embedding"]]
        for width in {len(u) for u in units if u is not None}:
            at = [i for i, u in enumerate(units) if u is not None and len(u) == width]
            vectors = np.stack([units[i] for i in at])
            yield pd.DataFrame({"node": b["node"].iloc[at], "copies": b["copies"].iloc[at], "vector": list(vectors), "buckets": list(buckets(vectors).reshape(len(at), -1))})


def _compare(least: float):
    def block(rows: pd.DataFrame, bucket: int, low: int, high: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Links inside one block, or between two: per vector the links owned by this bucket, and the group it falls into."""
        vectors, nodes, copies = np.stack(rows["vector"]), rows["node"].to_numpy(), rows["copies"].to_numpy()
        linked = vectors @ vectors.T >= least
        np.fill_diagonal(linked, False)
        if low != high:
            side = rows["block"].to_numpy()
            between = linked & (side[:, None] != side[None, :])
        else:
            between = linked
        i, j = np.nonzero(between)
        if len(i):
            codes = np.stack(rows["buckets"]).reshape(len(rows), TABLES, PROBES)
            owned = np.ones(len(i), bool)
            for start in range(0, len(i), 1 << 15):
                part = slice(start, start + (1 << 15))
                x, y = codes[i[part]], codes[j[part]]
                both = (x[:, :, :, None] == y[:, :, None, :]).any(axis=3)
                owned[part] = np.where(both, x, np.iinfo(np.int64).max).min(axis=(1, 2)) == bucket
            group, before = nodes.copy(), None
            while before is None or (group != before).any():
                before = group
                group = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1))
            yield nodes, np.bincount(i[owned], copies[j[owned]], len(rows)).astype(np.int64), group

    def run(pack: pd.DataFrame) -> pd.DataFrame:
        out = [x for (_, bucket, low, high), rows in pack.groupby(["label", "bucket", "low", "high"], sort=False) if len(rows) > 1 for x in block(rows, bucket, low, high)]
        nodes, links, group = (np.concatenate(c) for c in zip(*out)) if out else ([], [], [])
        return pd.DataFrame({"node": nodes, "links": links, "group": group}).astype("int64")

    return run


def similar_vectors(df: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least `least`, and group what is linked.

    Vectors that are null, zero or have null or non-finite parts, and those
    without a label, link with nothing. Equal vectors of a label are compared
    once and count as linked. Per row: `id_col`, `n_links`, `component_id` (the
    smallest id reachable by links) and `kept`, whether that is the row's own.
    Every link reported is exact; a link can be missed if its vectors share
    none of their buckets, which is rare near `least` and rarer above it.
    """
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)
    usable &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding")).withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    equal = rows.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    labels = equal.select("node", "label")
    placed = written(equal.select("node", "copies", "embedding").mapInPandas(_place, "node long, copies long, vector array<double>, buckets array<long>").join(labels, "node"), "placed-vectors")

    members = written(placed.select("label", "node", F.explode("buckets").alias("bucket")), "buckets")
    sizes = members.groupBy("label", "bucket").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK)).drop("count")
    shared = members.join(sizes, ["label", "bucket"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # a block meets itself and every other block of its bucket
    met = shared.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select("label", "bucket", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    met = written(met, "meeting-vectors")
    packs = met.count() // PACK + 1
    full = met.join(placed.drop("label"), "node").withColumn("pack", F.pmod(F.xxhash64("label", "bucket", "low", "high"), F.lit(packs)))
    found = written(full.groupBy("pack").applyInPandas(_compare(least), "node long, links long, group long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    per = placed.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
    per = per.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    out = written(rows.select("id", "node").join(per, "node", "left").select("id", "links", "component"), "linked-vectors")
    least_id = out.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "id")
    return out.join(least_id, "component", "left").select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
