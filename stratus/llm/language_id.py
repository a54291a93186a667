"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from stratus.llm.memos import make_room
from stratus.llm.tables import written

#: Hashed dimensions of the n-gram vectors.
DIMENSIONS = 8192

#: Distinct n-grams from which on a text's cosine hardly grows; shorter texts reach less, about in proportion.
FULL_TEXT = 400

#: Share of the lowest cosine in the sample that is still accepted; a whole table reaches lower than its sample.
MARGIN = 0.5

#: Language of a text without letters.
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the 1- to 3-letter n-grams of a whole text; None without a letter.

    Case is folded, and whatever stands between letters counts as one blank.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    one = np.where(letter, points, 0)[keep]
    one = np.concatenate(([0], one, [0])).astype(np.uint32)
    two = one[:-1] * np.uint32(0x9E3779B1) ^ one[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) ^ one[2:]
    counts = np.zeros(DIMENSIONS)
    for grams in (one, two, three):
        counts += np.bincount((grams * np.uint32(0xC2B2AE3D)) >> np.uint32(19), minlength=DIMENSIONS)
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors."""
    weighed = np.log1p(counts)
    weighed *= idf
    weighed /= np.maximum(np.sqrt(np.einsum("...i,...i->...", weighed, weighed))[..., None], 1e-12)
    return weighed


@dataclass
class Centroids:
    """A fitted model: idf weights, unit centroids with their languages, and the least cosine each accepts of a full text."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray


def _clusters(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of at most k clusters by cosine; starts from vectors far from each other."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fullness(counts: np.ndarray) -> np.ndarray:
    """How much of a full text's cosine each row of counts can reach, up to 1."""
    return np.minimum(1, np.count_nonzero(counts, axis=-1) / FULL_TEXT)


def _least_cosine(vectors: np.ndarray, full: np.ndarray, clusters: int, folds: int = 4) -> float:
    """The least cosine that a language's centroids accept of a full text.

    It lies below those of all its rows, each compared with clusters that were
    made without it.
    """
    if len(vectors) <= folds:
        return 0.0  # too few rows to tell
    reached = np.ones(len(vectors))
    for fold in range(folds):
        out = np.arange(len(vectors)) % folds == fold
        reached[out] = (vectors[out] @ _clusters(vectors[~out], clusters).T).max(axis=1) / full[out]
    return MARGIN * min(1.0, reached.min())


def fit(labelled: DataFrame, per_language: int = 400, clusters: int = 4, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Centroids:
    """Fit centroids on about `per_language` labelled rows of each language, chosen by a hash of their id.

    Rows without a label or without a letter teach nothing; if no other row is
    left, the model knows no language. The sample stays on the executors, where
    one task clusters one language; only document frequencies and centroids are
    gathered.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(F.col(id_col)).alias("draw")).where("lang is not null")
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    nothing = Centroids(np.zeros(DIMENSIONS, np.float32), np.empty((0, DIMENSIONS), np.float32), [], np.empty(0))
    if not shares:
        return nothing
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    sample = rows.where(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counts = [ngram_counts(t) for t in b["text"]]
            yield pd.DataFrame({"lang": b["lang"], "draw": b["draw"], "counts": [None if c is None else c.astype(np.float32).tobytes() for c in counts]})

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, found = 0, np.zeros(DIMENSIONS, np.int64)
        for b in batches:
            rows += len(b)
            for counts in b["counts"]:
                found += np.frombuffer(counts, np.float32) > 0
        yield pd.DataFrame({"rows": [rows], "found": [found.tobytes()]})

    sample = written(sample.mapInPandas(vectors, "lang string, draw long, counts binary").where("counts is not null"), "language-sample")
    parts = sample.coalesce(8).mapInPandas(met, "rows long, found binary").collect()
    size = sum(r["rows"] for r in parts)
    if not size:
        return nothing
    idf = (np.log((1 + size) / (1 + sum(np.frombuffer(r["found"], np.int64) for r in parts))) + 1).astype(np.float32)

    def cluster(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("draw")
        counts = np.stack([np.frombuffer(x, np.float32) for x in own["counts"]])
        weighed = weigh(counts, idf)
        centres = _clusters(weighed, clusters)
        return pd.DataFrame({"lang": own["lang"].iloc[0], "at": range(len(centres)), "centre": [c.astype(np.float32).tobytes() for c in centres], "least": _least_cosine(weighed, fullness(counts), clusters)})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, at int, centre binary, least double").collect()
    found.sort(key=lambda r: (r["lang"], r["at"]))
    return Centroids(idf, np.stack([np.frombuffer(r["centre"], np.float32) for r in found]), [r["lang"] for r in found], np.array([r["least"] for r in found]))


def identify(df: DataFrame, model: Centroids, least_cosine: float = 0.1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text by its nearest centroid.

    Per row: `id_col`, `lang_pred`, `score` (the cosine, 0 to 1) and `rejected`:
    true where the nearest centroid is farther than it accepts for a text of
    this length, or than `least_cosine` allows for any, and where the text is null or has no letter, which also makes it `und` with
    score 0. Ties go to the language first in the alphabet. A model that knows no
    language rejects every text as `und`.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room()
        model = sent.value
        for whole in batches:
            for start in range(0, len(whole), 256):
                b = whole.iloc[start : start + 256]
                counts = [ngram_counts(t) for t in b["text"]]
                blank = np.array([c is None or not model.languages for c in counts], bool)
                rows = np.stack([np.zeros(DIMENSIONS) if c is None else c for c in counts])
                if model.languages:
                    cosines = weigh(rows, model.idf) @ model.vectors.T
                    best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
                    least = np.maximum(least_cosine, model.least[best] * fullness(rows))
                    languages = np.array(model.languages, object)[best]
                else:
                    score, least, languages = np.zeros(len(b)), 0.0, np.full(len(b), UNDETERMINED, object)
                languages[blank] = UNDETERMINED
                yield pd.DataFrame({id_col: b["id"], "lang_pred": languages, "score": np.where(blank, 0.0, score), "rejected": blank | (score < least)})

    schema = StructType([StructField(id_col, df.schema[id_col].dataType), StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)
