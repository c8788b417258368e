"""Rank all documents for each of many search items by a lexical score, exactly, with a dual-tree search.

Documents and items are sparse vectors over terms; a score is their product.  Both sides form hierarchies:
neighbours share a node that holds the largest value of each coordinate among them.  The product of two
nodes bounds every score between their members, so a pair of nodes is left out as a whole once each item
under it already has better documents.

The search runs in every task over its own documents; only the best few for each item leave it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.words import ALPHANUMERIC, hash_words, in_parts, split_words
from contrail.session import materialize, ship_library

FANOUT = 8                   # members of a node
BLOCK_CELLS = 4_000_000      # terms times items that one search holds; more items take another search
LENGTH_PERCENT = 75          # how far a document's length counts against it
NO_KEY = 2 ** 63 - 1         # stands for a null document key, which comes last among equal scores


def text_terms(text: str | None) -> np.ndarray:
    """A hash of each term of a text: letters, digits and all characters beyond ASCII, A-Z in lower case."""
    return hash_words(*split_words(text or "", ALPHANUMERIC))


def item_blocks(items: Iterator[tuple], cells: int = BLOCK_CELLS) -> Iterator[list[tuple]]:
    """Runs of (key, text) items, cut so that items times distinct terms stays within ``cells``.

    An item that is larger by itself makes a block of its own.
    """
    block, seen = [], set()
    for key, text in items:
        terms = set(text_terms(text).tolist())
        if block and len(seen | terms) * (len(block) + 1) > cells:
            yield block
            block, seen = [], set()
        block.append((key, text))
        seen |= terms
    if block:
        yield block


class Hierarchy:
    """Sparse vectors and, level by level, groups of ``FANOUT`` of them with their coordinates' largest values.

    Level 0 holds the vectors themselves, the last level one node over everything.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int, terms: int):
        self.levels = []
        while True:
            cell = row * terms + term
            order = np.argsort(cell, kind="stable")
            cell, first = np.unique(cell[order], return_index=True)
            value = np.maximum.reduceat(value[order], first) if len(first) else value
            row, term = np.divmod(cell, terms)
            self.levels.append((np.searchsorted(row, np.arange(rows + 1)), term, value))
            if rows <= 1:
                break
            row, rows = row // FANOUT, -(-rows // FANOUT)

    def dense(self, level: int, terms: int) -> np.ndarray:
        """A level as a matrix of terms by nodes."""
        starts, term, value = self.levels[level]
        out = np.zeros((terms, len(starts) - 1), np.int64)
        out[term, np.repeat(np.arange(len(starts) - 1), np.diff(starts))] = value
        return out


class BestDocuments:
    """The highest-scoring documents found so far for each item; of equal scores the lowest keys."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.heaps = [[] for _ in range(items)]
        self.score = np.zeros(items, np.int64)             # each item's weakest score, 0 until it has k documents
        self.key = np.full(items, NO_KEY, np.int64)        # and the key that it belongs to

    def add(self, items: np.ndarray, scores: np.ndarray, key: int) -> None:
        better = (scores > self.score[items]) | (scores == self.score[items]) & (key < self.key[items])
        for item, score in zip(items[better].tolist(), scores[better].tolist()):
            heap = self.heaps[item]
            if len(heap) < self.k:
                heapq.heappush(heap, (score, -key))
            else:
                heapq.heappushpop(heap, (score, -key))
            if len(heap) == self.k:
                self.score[item], self.key[item] = heap[0][0], -heap[0][1]

    def weakest(self, levels: int) -> list[np.ndarray]:
        """The weakest score under each node of the item hierarchy."""
        out = [self.score]
        for _ in range(levels - 1):
            out.append(np.minimum.reduceat(out[-1], np.arange(0, len(out[-1]), FANOUT)))
        return out


def search(documents: Hierarchy, keys: np.ndarray, items: list[np.ndarray], best: BestDocuments) -> None:
    """Add to ``best`` every document that ranks among the best of an item.

    ``items`` are the dense levels of the item hierarchy, which both sides descend together.
    """
    weakest = best.weakest(len(items))

    def visit(level: int, node: int, depth: int, nodes: np.ndarray) -> None:
        nonlocal weakest
        starts, terms, values = documents.levels[level]
        part = slice(starts[node], starts[node + 1])
        bounds = values[part] @ items[depth][np.ix_(terms[part], nodes)]
        alive = (bounds > 0) & (bounds >= weakest[depth][nodes])
        if not alive.any():
            return
        nodes, bounds = nodes[alive], bounds[alive]
        if level == depth == 0:
            best.add(nodes, bounds, int(keys[node]))
            return
        if depth:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            depth -= 1
            nodes = nodes[nodes < items[depth].shape[1]]
        if not level:
            visit(0, node, depth, nodes)
            return
        for child in range(node * FANOUT, min((node + 1) * FANOUT, len(documents.levels[level - 1][0]) - 1)):
            visit(level - 1, child, depth, nodes)
        if level == 1:
            weakest = best.weakest(len(items))

    visit(len(documents.levels) - 1, 0, len(items) - 1, np.array([0]))


def _similar_first(vectors: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """An order that puts vectors with the same rarest terms next to each other."""
    rarest = [tuple(sorted(v.tolist(), key=lambda t: -weights[t])[:3]) for v in vectors]
    return np.array(sorted(range(len(vectors)), key=rarest.__getitem__), np.int64)


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and how often it holds each term of the sorted ``vocabulary``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches):
            rows = []
            for key, text in zip(part["key"], part["text"]):
                terms = text_terms(text)
                at = np.searchsorted(vocabulary, terms)
                known = at[vocabulary[np.minimum(at, len(vocabulary) - 1)] == terms]
                found, times = np.unique(known, return_counts=True)
                rows.append((key, len(terms), found.astype(np.int32), times))
            yield pd.DataFrame(rows, columns=["key", "n", "terms", "times"])

    return docs.mapInPandas(count, "key long, n long, terms array<int>, times array<long>")


def _search_block(docs: DataFrame, block: list[tuple], k: int) -> DataFrame | None:
    """The best documents (``item``, ``key``, ``score``) of each item of a block, by position in it."""
    texts = [np.unique(text_terms(text), return_counts=True) for _, text in block]
    vocabulary = np.unique(np.concatenate([terms for terms, _ in texts]))
    if not len(vocabulary):
        return None
    vectors = materialize(_count_terms(docs, vocabulary), "search-terms")
    total = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    if not total["docs"]:
        return None
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():   # the items' terms only
        holders[term] = count
    n_docs, n_terms = total["docs"], total["terms"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)

    found = [(np.searchsorted(vocabulary, terms), times) for terms, times in texts]
    order = _similar_first([terms for terms, _ in found], weights)
    term = np.concatenate([found[i][0] for i in order])
    value = weights[term] * np.concatenate([found[i][1] for i in order])
    row = np.repeat(np.arange(len(order)), [len(found[i][0]) for i in order])
    tree = Hierarchy(row, term, value, len(order), len(vocabulary))
    items = [tree.dense(level, len(vocabulary)) for level in range(len(tree.levels))]

    def best_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestDocuments(len(order), k)
        for part in batches:
            part = part[part["terms"].map(len) > 0]
            if part.empty:
                continue
            part = part.iloc[_similar_first(part["terms"].tolist(), weights)]
            sizes = part["terms"].map(len).to_numpy()
            length = [100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_terms for n in part["n"].tolist()]
            times = np.concatenate(part["times"].tolist())
            factors = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(np.array(length, np.int64), sizes))
            documents = Hierarchy(np.repeat(np.arange(len(part)), sizes), np.concatenate(part["terms"].tolist()).astype(np.int64),
                                  factors, len(part), len(vocabulary))
            search(documents, part["key"].to_numpy(), items, best)
        yield pd.DataFrame([(int(order[i]), -key, score) for i, heap in enumerate(best.heaps) for score, key in heap],
                           columns=["item", "key", "score"])

    return vectors.mapInPandas(best_of_task, "item int, key long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
                   item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: (item key, ``rank``, document key, ``score``).

    A document scores, for each term of the item, the term's rarity times a factor that grows with the
    term's occurrences and falls with the document's length.  All arithmetic but the rarity's logarithm is
    in whole numbers, so that results don't depend on the order of sums.  Only scores above 0 are ranked;
    equal scores go by ascending document key.

    Document keys are whole numbers.  Every row is a document and an item of its own, repeated rows and
    keys included; null document keys come last among equal scores.  Null and empty texts match nothing.
    Empty tables give an empty result.  Other columns are ignored.

    Items are searched in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    ship_library(spark)
    item_type, key_type = items.schema[item_key].dataType, docs.schema[key].dataType
    schema = T.StructType([T.StructField(item_key, item_type), T.StructField("rank", T.IntegerType()),
                           T.StructField(key, key_type), T.StructField("score", T.LongType())])
    narrow = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NO_KEY)).alias("key"), F.col(f"`{text}`").alias("text"))
    results = []
    for block in item_blocks(items.select(f"`{item_key}`", f"`{item_text}`").toLocalIterator()):
        found = _search_block(narrow, block, k)
        if found is None:
            continue
        # Each task gives k documents for an item; groups of tasks agree before all do.
        found = found.withColumn("part", F.spark_partition_id() % 1000)
        for keys in (["item", "part"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "key")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                      T.StructType([T.StructField("item", T.IntegerType()), T.StructField("name", item_type)]))
        document = F.when(F.col("key") != NO_KEY, F.col("key")).cast(key_type)
        results.append(found.join(names, "item").select(F.col("name").alias(item_key), "rank", document.alias(key), "score"))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], schema)
