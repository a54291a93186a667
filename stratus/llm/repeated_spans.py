"""Removal of passages that occur more than once, by compaction of a De Bruijn graph of words.

Every run of `window` words is an edge of the graph. Edges that follow each
other in a text and share their least k-mer, the anchor, form a path, and one
row stands for the whole path. Paths with equal words are joined on anchor and
words: their edges all repeat, and are never looked at one by one. Only where
an anchor has different paths does the graph branch; there, one source of each
path is read again at its coordinates and its edges are compared singly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratus.llm import words
from stratus.llm.tables import small, written

#: Words of the k-mers from which a window's anchor is chosen.
KMER = 8

#: Keys that are joined by broadcast at most, as they are the most frequent ones.
MOST_HOT = 100_000


def _paths(numbers: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, body, first window and number of windows of each path of a text."""
    edges = words.runs(numbers, window)
    if not len(edges):
        return edges, edges, edges, edges
    kmers = words.runs(numbers, KMER)
    anchors = words.leftmost_minima(kmers, window - KMER + 1)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last = np.concatenate((first[1:], [len(edges)])) - 1
    # the first and the last window together cover the path
    body = words.mixed(edges[first] * np.uint64(3) + words.mixed(edges[last]) + (last - first).astype(np.uint64))
    return kmers[anchors[first]], body, first, last - first + 1


def _find_paths(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, found = b.column("key").to_numpy(), []
            for text in b.column("text"):
                found.append(_paths(words.numbered(words.split(text.as_py())), window))
            if found:
                anchor, body, first, count = (np.concatenate([f[i] for f in found]) for i in range(4))
                key = np.repeat(keys, [len(f[0]) for f in found])
                columns = [anchor.astype(np.uint64).view(np.int64), body.astype(np.uint64).view(np.int64), key, first.astype(np.int32), count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "body", "key", "first", "count"])

    return run


def _read_edges(window: int):
    """The edges of the asked paths, read at their coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for key, text, asked in zip(b.column("key").to_pylist(), b.column("text"), b.column("asked").to_pylist()):
                edges = words.runs(words.numbered(words.split(text.as_py())), window).view(np.int64)
                for x in asked:
                    places = np.arange(x["first"], x["first"] + x["count"])
                    out.append((np.full(len(places), x["anchor"]), edges[places], np.full(len(places), key), places.astype(np.int32)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor", "edge", "key", "first"])

    return run


def _among(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose `keys` are in `found`, which counts the rows of each key in `copies`.

    Fewer than `MOST_HOT` keys can have more than that part of all rows. They
    are broadcast, so that no task gets all rows of a frequent key.
    """
    many = rows.count() // MOST_HOT
    hot = F.broadcast(found.where(F.col("copies") > many).select(*keys))
    rest = found.where(F.col("copies") <= many).select(*keys)
    return rows.join(hot, keys, "left_semi").unionByName(rows.join(hot, keys, "left_anti").join(rest, keys, "left_semi"))


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """`key`, `first` and `count` of stretches of windows whose words also start elsewhere."""
    paths = written(texts.mapInArrow(_find_paths(window), "anchor long, body long, key long, first int, count int"), "paths")
    shared = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    paths = written(_among(paths, shared, ["anchor"]), "shared-paths")
    bodies = written(paths.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "count")).alias("source")), "path-bodies")
    whole = _among(paths, bodies.where("copies > 1"), ["anchor", "body"]).select("key", "first", "count")

    branching = bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    open_paths = _among(bodies.drop("copies"), branching, ["anchor"]).select("anchor", "source.*")
    asked = written(open_paths.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "count")).alias("asked")), "branching-paths")
    sources = texts.join(small(asked), "key").select("key", "text", "asked")
    edges = written(sources.mapInArrow(_read_edges(window), "anchor long, edge long, key long, first int").distinct(), "edges")
    twice = edges.groupBy("anchor", "edge").count().where("count > 1").select("anchor", "edge")
    single = edges.join(twice, ["anchor", "edge"], "left_semi").select("key", "first", F.lit(1).alias("count"))
    return whole.unionByName(single)


def remove_repeated(df: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Remove each word that stands in a run of `window` words which also starts anywhere else.

    Words are what ASCII white space separates; runs do not cross texts, may
    overlap, and are judged on the input. Per row: `id_col`, `n_words`,
    `n_removed`, `kept_sha256` of the kept words joined by one blank and, with
    `with_text`, that `text`. A null text has no words. Rows are told apart by
    a 64-bit checksum of id and text, so copies under one id count as repeats.
    """
    id_type = df.schema[id_col].dataType
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("key", F.xxhash64("id", "text"))
    found = repeated_windows(rows.select("key", "text"), window).groupBy("key").agg(F.collect_set(F.struct("first", "count")).alias("found"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for key, text, spans in zip(b["id"], b["text"], b["found"]):
                kept = all_words = words.split(text)
                if spans is not None:
                    change = np.zeros(len(all_words) + 1, np.int64)
                    np.add.at(change, [x["first"] for x in spans], 1)
                    np.add.at(change, [x["first"] + x["count"] + window - 1 for x in spans], -1)
                    kept = [all_words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                joined = b" ".join(kept)
                out.append((key, len(all_words), len(all_words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode() if with_text else None))
            yield pd.DataFrame(out, columns=[f.name for f in schema])

    schema = StructType([StructField(id_col, id_type), StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_sha256", StringType()), StructField("text", StringType())])
    out = rows.join(found, "key", "left").select("id", "text", "found").mapInPandas(run, schema)
    return out if with_text else out.drop("text")
