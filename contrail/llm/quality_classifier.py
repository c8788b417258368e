"""Document quality from gradient-boosted trees over statistics of the text.

Training takes a bounded sample of labelled documents; its histograms of binned statistics need no sorted
data.  The trees are complete binary trees stored as flat arrays, so that a batch of documents walks down
all of them with a few numpy lookups per level.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import split_words, hash_words
from contrail.session import ship_library

MAX_TRAINING_ROWS = 20_000
BINS, DEPTH, TREES, RATE = 64, 4, 60, 0.2
STATISTICS = ["bytes", "words", "word_bytes", "upper", "digits", "spaces", "symbols", "stops", "lines", "line_bytes",
              "distinct_words", "distinct_lines", "repeated_pairs", "one_byte_words", "symbol_ends", "non_ascii", "packed"]


def text_statistics(text: str | None) -> list[float]:
    """Shares and mean lengths that tell prose from debris; all 0 for an empty text."""
    if not text:
        return [0.0] * len(STATISTICS)
    raw = text.encode()
    n = len(raw)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    data, starts, ends = split_words(text)
    words = max(1, len(starts))
    hashes = hash_words(data, starts, ends)
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    last = np.frombuffer(raw, np.uint8)[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    lines = raw.split(b"\n")
    count = lambda chars: float(seen[list(chars)].sum()) / n
    return [
        np.log1p(n), np.log1p(len(starts)), float((ends - starts).sum()) / words, float(seen[65:91].sum()) / n,
        float(seen[48:58].sum()) / n, count(b" \t\r\n"), count(b"#*$%&|<>@\\^_{}[]~=+/"), count(b".,;:!?"),
        np.log1p(len(lines)), n / len(lines), len(np.unique(hashes)) / words, len(set(lines)) / len(lines),
        1 - len(np.unique(pairs)) / max(1, len(pairs)), float((ends - starts == 1).sum()) / words,
        float(np.isin(last, list(b"#*$%&|<>!")).sum()) / words, float(seen[128:].sum()) / n,
        len(zlib.compress(raw, 1)) / n,
    ]


@dataclass
class Trees:
    """Boosted trees; node ``i`` of a tree has children ``2i + 1`` and ``2i + 2``."""
    edges: np.ndarray       # statistics x (BINS - 1): upper bounds of the bins
    feature: np.ndarray     # trees x inner nodes
    limit: np.ndarray       # trees x inner nodes: the highest bin that goes left
    leaf: np.ndarray        # trees x leaves
    base: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i]) for i, e in enumerate(self.edges)], 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        bins, trees = self.bins(rows), np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(DEPTH):
            value = np.take_along_axis(bins, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.limit[trees, node])
        raw = self.base + self.leaf[trees, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-raw))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost logistic loss with trees of fixed depth, splitting on histograms of gradients."""
    width, inner = rows.shape[1], 2 ** DEPTH - 1
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    share = np.clip(labels.mean(), 0.001, 0.999)
    model = Trees(edges, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), BINS), np.zeros((TREES, inner + 1)),
                  float(np.log(share / (1 - share))))
    bins = model.bins(rows)
    raw = np.full(len(rows), model.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-raw))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            cell = (node - first)[:, None] * BINS + bins + np.arange(width) * count * BINS
            sums = [np.bincount(cell.ravel(), np.repeat(v, width), width * count * BINS).reshape(width, count, BINS).cumsum(2)
                    for v in (slope, curve)]
            gain = lambda g, h: g * g / (h + 1)
            left, right = sums, [s[:, :, -1:] - s for s in sums]
            better = gain(*left) + gain(*right) - gain(*[s[:, :, -1:] for s in sums])
            better[np.minimum(left[1], right[1]) < 1] = 0          # too few documents on one side
            best = better.transpose(1, 0, 2).reshape(count, -1).argmax(1)
            split = better.transpose(1, 0, 2).reshape(count, -1).max(1) > 1e-9
            model.feature[tree, first:first + count] = best // BINS
            model.limit[tree, first:first + count] = np.where(split, best % BINS, BINS)
            node = 2 * node + 1 + (bins[np.arange(len(rows)), model.feature[tree, node]] > model.limit[tree, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        model.leaf[tree] = RATE * g / (h + 1)
        raw += model.leaf[tree, node - inner]
    return model


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
          max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit trees to the documents of at most ``max_rows`` labelled keys, those with the lowest hashes.

    The keys are chosen from ``labels`` alone, so that only chosen texts are looked at and none of them
    moves: tasks turn them into a few numbers each.  Rows with a null label or key are left out; of documents
    or labels that repeat a key one counts, and null texts count as empty.  Without any labelled document the
    model scores every document 0.5.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("y")).dropna()
    chosen = known.groupBy("key").agg(F.min("y").alias("y")).orderBy(F.xxhash64("key"), "key").limit(max_rows)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")     # max_rows short rows
    rows = sample.select("key", "y", statistics("text").alias("x")).groupBy("key").agg(F.min("y").alias("y"), F.min("x").alias("x"))
    rows = rows.orderBy("key").toPandas()
    if rows.empty:
        return fit_trees(np.zeros((2, len(STATISTICS))), np.array([0.0, 1.0]))
    return fit_trees(np.array(rows["x"].tolist()), rows["y"].to_numpy())


def with_scores(docs: DataFrame, model: Trees, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the model's probability that a document is of good quality.

    Null texts score as empty ones, repeated rows score alike, an empty table stays empty, and an existing
    column named ``score`` is replaced.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
            yield pd.Series(model.score(rows))

    return docs.withColumn("score", score(text))
