"""Main text of web pages: boosted trees judge the DOM's elements, a tree decoding makes their choices agree."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratus.llm import dom, layouts

#: Log odds given to runs of bare text: a lost sentence of the article weighs more than a line too many.
RUN_ODDS = 1.0


@dataclass
class MainTextModel:
    """Weights of attribute words, and trees as arrays: feature (-1: leaf), threshold, left child, right child, value."""

    words: dict[str, float]
    trees: list[tuple[np.ndarray, ...]]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := feature[at] >= 0).any():
                goes = rows[np.arange(len(rows)), feature[at]] <= threshold[at]
                at = np.where(inner, np.where(goes, left[at], right[at]), at)
            total += value[at]
        return 2 * total


def _word_weights(pages: list[list[dom.Element]]) -> dict[str, float]:
    """Log odds of each attribute word and element name on articles against page furniture."""
    seen = {"1": Counter(), "0": Counter()}
    for elements in pages:
        for e in elements:
            if e.main:
                seen[e.main].update(e.words)
    return {w: math.log((seen["1"][w] + 0.5) / (seen["0"][w] + 0.5)) for w in set(seen["1"]) | set(seen["0"])}


def _flat(node) -> tuple[np.ndarray, ...]:
    """A fitted tree's nodes as arrays."""
    nodes, todo = [], [(node, None, 0)]
    while todo:
        node, above, side = todo.pop()
        number = len(nodes)
        if above is not None:
            nodes[above][side] = number
        inner = node.subtreeDepth() > 0
        nodes.append([node.split().featureIndex() if inner else -1, node.split().threshold() if inner else 0.0, number, number, node.prediction()])
        if inner:
            todo += [(node.leftChild(), number, 2), (node.rightChild(), number, 3)]
    feature, threshold, left, right, value = zip(*nodes)
    return np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value)


def fit(spark: SparkSession, pages: int = 500, trees: int = 12, depth: int = 5) -> MainTextModel:
    """Learn from `pages` labelled layouts; their number bounds the cost."""
    parsed = [dom.parse(layouts.page(seed)) for seed in range(pages)]
    words = _word_weights(parsed)
    rows = []
    for elements in parsed:
        label: list[str | None] = []
        for e, x in zip(elements, dom.features(elements, words)):
            label.append(e.main or (label[e.parent] if e.parent >= 0 else None))
            if label[-1] and e.chars:
                rows.append((float(label[-1]), x))
    frame = spark.createDataFrame([(y, [float(v) for v in x]) for y, x in rows], "label double, x array<double>").coalesce(1)
    frame = frame.select("label", array_to_vector("x").alias("features")).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(frame)
    frame.unpersist()
    flat = []
    for tree, weight in zip(model._java_obj.trees(), model.treeWeights):
        feature, threshold, left, right, value = _flat(tree.rootNode())
        flat.append((feature, threshold, left, right, value * weight))
    return MainTextModel(words, flat)


def choose(elements: list[dom.Element], log_odds: Sequence[float]) -> list[bool]:
    """The likeliest choice in which nothing is kept below a dropped element.

    An element is dropped with all below it, or kept while its children choose
    for themselves; the sum of the log odds decides, from the leaves up. Inline
    elements in a run of bare text stay with it, so that no sentence has a hole.
    """
    dropped, kept = [0.0] * len(elements), [0.0] * len(elements)
    for i in range(len(elements) - 1, -1, -1):
        e = elements[i]
        own = log_odds[i] + RUN_ODDS * (e.name == dom.RUN) if e.chars else 0.0
        dropped[i] -= own
        kept[i] += own
        if e.parent >= 0:
            dropped[e.parent] += dropped[i]
            kept[e.parent] += max(dropped[i], kept[i])
    choice: list[bool] = []
    for i, e in enumerate(elements):
        # a run that holds all of the page's text has nothing around it
        alone = e.name == dom.RUN and e.chars == elements[0].chars
        bound = alone or e.parent < 0 or e.name in dom.FRAME or elements[e.parent].name == dom.RUN
        choice.append((e.parent < 0 or choice[e.parent]) and (bound or kept[i] >= dropped[i]))
    return choice


def main_texts(pages: Sequence[str | None], model: MainTextModel) -> list[str]:
    """The articles of some pages, judged together; empty for a page without one."""
    parsed = [dom.parse(html or "") for html in pages]
    log_odds = model.log_odds(np.array([x for elements in parsed for x in dom.features(elements, model.words)]))
    texts, start = [], 0
    for elements in parsed:
        keep = choose(elements, log_odds[start : start + len(elements)].tolist())
        start += len(elements)
        texts.append("\n".join(dom.blocks(elements, keep)))
    return texts


def extract(pages: DataFrame, model: MainTextModel, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The `keep` columns of every row with the main `text` of its page and `n_chars`; null html gives an empty text."""
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            html = b.pop("_html").tolist()
            texts = [t for i in range(0, len(html), 64) for t in main_texts(html[i : i + 64], sent.value)]
            yield b.assign(text=texts, n_chars=[len(t) for t in texts])

    schema = StructType([*(pages.schema[c] for c in keep), StructField("text", StringType()), StructField("n_chars", LongType())])
    return pages.select(*keep, F.col(html_col).alias("_html")).mapInPandas(run, schema)
