"""Find passages that documents share, exactly or nearly, with compact windows of min-hashes.

All passages around a word shingle in which it has the lowest hash share that hash as their signature, so
one compact window stands for all of them.  The windows of a text are
the nodes of the Cartesian tree over its hashes that are wide enough for a passage.  Two documents with a
similar passage have windows of equal signature for most hash functions.

Documents meet at the first document of each signature, which needs no pairs among the many that share a
common passage.  Pairs whose windows agree for enough hash functions within one passage are verified on the texts.

A first document may hold only the core of what two others share, such as a notice inside a longer passage.
So what a document was found to share is set aside, and the windows around it are formed again from the
words beside it, until no two documents meet any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import hash_words, in_parts, mix, shingles, split_words
from contrail.session import broadcast_if_small, materialize, ship_library

WORDS = 5             # words of a shingle
HASHES = 5            # hash functions, of which two must agree before a pair is verified
ASIDE = np.uint64(1 << 63)        # higher than the hash of any shingle that is not set aside
WINDOW_COLUMNS = "id {0}, hash int, signature long, at int"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbours in every row, from running minima of blocks of that width."""
    rows, size = values.shape
    blocks = np.full((rows, -(-size // width), width), np.iinfo(values.dtype).max, values.dtype)
    blocks.reshape(rows, -1)[:, :size] = values
    ahead = np.minimum.accumulate(blocks, 2).reshape(rows, -1)
    behind = np.minimum.accumulate(blocks[:, :, ::-1], 2)[:, :, ::-1].reshape(rows, -1)
    return np.minimum(behind[:, :size - width + 1], ahead[:, width - 1:size])


def wide_nodes(values: np.ndarray, width: int) -> np.ndarray:
    """For each row, which positions have the lowest value of some ``width`` neighbours, ties included.

    These are the nodes of the row's Cartesian tree that span ``width`` or more, one for each compact window.
    A position is one of them if its value is the highest of the minima around it.
    """
    rows, size = values.shape
    if size < width:
        return np.zeros(values.shape, bool)
    around = np.full((rows, size + width - 1), np.iinfo(values.dtype).max, values.dtype)
    around[:, width - 1:size] = ~_lowest(values, width)
    return _lowest(around, width) == ~values


def word_shingles(text: str | None) -> np.ndarray:
    """The hash of the shingle at each word, in text order."""
    return shingles(hash_words(*split_words(text or "")), WORDS)


def _equal_runs(left: np.ndarray, right: np.ndarray, gap: int) -> list[tuple[int, int, int]]:
    """(start in left, start in right, size) of equal runs from the start on, until more than ``gap`` is skipped."""
    i, j, runs = 0, 0, []
    while True:
        size, step = 0, 32
        while True:
            x, y = left[i + size:i + size + step], right[j + size:j + size + step]
            shorter = min(len(x), len(y))
            same = x[:shorter] == y[:shorter]
            if not same.all():
                size += int(same.argmin())
                break
            size, step = size + shorter, 4 * step
            if not shorter:
                break
        if size:
            runs.append((i, j, size))
        i, j = i + size, j + size
        x, y = np.nonzero(left[i:i + gap + 1, None] == right[None, j:j + gap + 1])
        if not len(x) or (x + y).min() > gap:
            return runs
        nearest = (x + y).argmin()
        i, j = i + int(x[nearest]), j + int(y[nearest])


def _similar_parts(runs: np.ndarray, percent: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, end in left, start, end in right, equal shingles) of the longest similar part of ``runs``, then of the rest."""
    waiting = [runs]
    while waiting:
        runs = waiting.pop()
        if not len(runs):
            continue
        starts, sizes = runs[:, :2], runs[:, 2]
        gaps = (starts[1:] - starts[:-1] - sizes[:-1, None]).sum(1)
        # A part is similar if its equal shingles outweigh those in its gaps.
        after = np.cumsum((100 - percent) * sizes - percent * np.concatenate(([0], gaps)))
        before = after - (100 - percent) * sizes
        last = np.searchsorted(-np.maximum.accumulate(after[::-1])[::-1], -before, "right") - 1
        first = int((starts[last, 0] + sizes[last] - starts[:, 0]).argmax())
        end = int(last[first])
        yield (int(starts[first, 0]), int(starts[end, 0] + sizes[end]), int(starts[first, 1]),
               int(starts[end, 1] + sizes[end]), int(sizes[first:end + 1].sum()))
        waiting += [runs[:first], runs[end + 1:]]


def matching_passages(left: np.ndarray, right: np.ndarray, anchors: list[tuple[int, list[int]]], width: int,
                      percent: int) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """(start in left, start in right, shingles, similarity in percent) of each passage that both texts hold.

    Also returns (start, end) in left of everything found equal, in passages or too short for one.

    ``anchors`` are positions in left, each with all positions in right that hold the same.  From each, equal runs are followed both ways
    over gaps; longer gaps than those followed only part passages that are long enough by themselves.  Of
    the shingles of a passage and its counterpart, ``percent`` must agree in order.  A passage with edits at
    its ends is as wide as ``width`` with them.
    """
    gap = 2 * (width - 1) * (100 - percent) // percent
    covered, followed, found, equal = np.zeros(len(left), bool), {}, [], []
    for l, r in ((l, r) for l, places in sorted(anchors) if not covered[l] for r in places):
        if covered[l] or followed.get(r - l, 0) > l:
            continue
        back = [(l - i - n, r - j - n, n) for i, j, n in _equal_runs(left[:l][::-1], right[:r][::-1], gap)]
        runs = back[::-1] + [(l + i, r + j, n) for i, j, n in _equal_runs(left[l:], right[r:], gap)]
        for i, j, n in runs:
            followed[j - i] = max(followed.get(j - i, 0), i + n)
            equal.append((i, i + n))
        for a, b, c, d, both in _similar_parts(np.array(runs), percent):
            missing = max(0, width - (b - a))
            ahead = min(missing, a, c)
            behind = missing - ahead
            if behind > min(len(left) - b, len(right) - d):
                continue
            a, b, c, d = a - ahead, b + behind, c - ahead, d + behind
            share = 100 * both // (b - a + d - c - both)
            if share >= percent:
                covered[a:b] = True
                found.append((a, c, b - a, share))
                equal.append((a, b))
    return found, equal


def _marked(size: int, starts: list[int], ends: list[int]) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.minimum(starts, size), 1)
    np.add.at(edges, np.minimum(ends, size), -1)
    return edges[:-1].cumsum() > 0


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """The compact windows of each text: all, or those that change when the ranges in ``aside`` are set aside."""
    kind = docs.schema["id"].dataType.simpleString()
    again = "aside" in docs.columns
    ranges = [F.col("aside.start").alias("starts"), F.col("aside.end").alias("ends")] if again else []

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds = np.array([[i * 0x9E3779B97F4A7C15 % 2 ** 64] for i in range(HASHES)], np.uint64)
        for batch in in_parts(batches):
            counts, parts = [], [np.empty((3, 0), np.int64)]
            for row in batch.itertuples():
                hashes = word_shingles(row.text)
                if len(hashes) < width:
                    counts.append(0)
                    continue
                values = mix(hashes + seeds) >> np.uint64(1)
                if again:
                    aside = _marked(len(hashes), row.starts, row.ends)
                    before = np.concatenate(([0], aside.cumsum()))
                    places = np.arange(len(hashes))
                    near = before[np.minimum(places + width, len(hashes))] > before[np.maximum(places - width + 1, 0)]
                    number, at = (wide_nodes(values | aside * ASIDE, width) & near & ~aside).nonzero()
                else:
                    number, at = wide_nodes(values, width).nonzero()
                signature, keep = values[number, at].view(np.int64), np.ones(len(at), bool)
                # In repetitive text, one window is enough for each stretch with the same lowest shingle.
                keep[1:] = (signature[1:] != signature[:-1]) | (at[1:] // width != at[:-1] // width)
                parts.append(np.stack([number, signature, at])[:, keep])
                counts.append(int(keep.sum()))
            found = pd.DataFrame(dict(zip(("hash", "signature", "at"), np.concatenate(parts, 1))))
            found.insert(0, "id", np.repeat(batch["id"].to_numpy(), counts))
            yield found

    return docs.select("id", "text", *ranges).mapInPandas(cut, WINDOW_COLUMNS.format(kind))


def _meetings(windows: DataFrame, width: int) -> DataFrame:
    """Each document with the first documents of its signatures, and the positions where they meet.

    Two windows of different hash functions must lie within one passage of ``width``.
    """
    heads = windows.groupBy("signature").agg(F.min(F.struct("id", "at")).alias("head"), F.max("id").alias("last")).where("head.id != last")
    heads = materialize(heads.select("signature", "head"), "signatures")     # its own table: the join can split a hot one
    met = windows.join(heads, "signature").where(F.col("id") != F.col("head.id"))
    pairs = met.groupBy("id", F.col("head.id").alias("other")).agg(
        F.array_sort(F.collect_set(F.struct("at", "hash", F.col("head.at").alias("there")))).alias("anchors"))
    size = F.size("anchors")
    close = F.zip_with(F.slice("anchors", 1, size - 1), F.slice("anchors", 2, size),
                       lambda a, b: (a["hash"] != b["hash"]) & (b["at"] - a["at"] < width))
    return materialize(pairs.where(size > 1).where(F.exists(close, lambda both: F.coalesce(both, F.lit(False)))), "passage-pairs")


def _texts_of(bodies: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``bodies`` that ``ids`` names, so that a join moves no other texts."""
    ids = ids.toDF("id").distinct()
    return bodies.join(broadcast_if_small(ids, ids.count()), "id", "left_semi")


def repeated_passages(docs: DataFrame, min_words: int = 50, percent: int = 80, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that nearly repeat a passage of another document.

    Returns key, ``start`` and ``n_words`` (the passage, in words), ``other`` and ``other_start`` (where it
    also stands) and ``similarity`` (percent of shared five-word shingles).  Each document is held against
    the first document that shares a signature with it, so a passage of n documents gives about n rows,
    and a few more where some of them share a longer one.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  Null, empty and short texts
    have no passages.  Rows with one key count as one document; rows with a null key can't be named in the
    result and are left out.  An empty table gives an empty result.
    """
    ship_library(docs.sparkSession)
    width = min_words - WORDS + 1
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    pairs = _meetings(_windows(texts, width), width)
    bodies = materialize(_texts_of(texts, pairs.select(F.explode(F.array("id", "other")))), "passage-texts")

    @F.pandas_udf("struct<passages: array<struct<start long, other_start long, size long, similarity long>>, equal: array<struct<start int, end int>>>")
    def compare(left: pd.Series, right: pd.Series, anchors: pd.Series) -> pd.DataFrame:
        hashed, rows = lru_cache(maxsize=64)(word_shingles), []
        for a, b, at in zip(left, right, anchors):
            found, equal = matching_passages(hashed(a), hashed(b), [(x["at"], [x["there"]]) for x in at], width, percent)
            equal += [(x["at"], x["at"] + 1) for x in at]       # so that no two documents meet twice at one place
            rows.append(([dict(zip(("start", "other_start", "size", "similarity"), f)) for f in found],
                         [{"start": start, "end": end} for start, end in set(equal)]))
        return pd.DataFrame(rows, columns=["passages", "equal"])

    compared = []
    while not pairs.isEmpty():
        there = _texts_of(bodies, pairs.select("other")).toDF("other", "other_text")
        both = pairs.join(_texts_of(bodies, pairs.select("id")), "id").join(there, "other")
        compared.append(materialize(both.select("id", "other", compare("text", "other_text", "anchors").alias("c")).select("id", "other", "c.*"), "passages"))
        equal = reduce(DataFrame.unionByName, compared).join(compared[-1].select("id").distinct(), "id", "left_semi")
        aside = equal.select("id", F.explode("equal").alias("range")).groupBy("id").agg(F.collect_set("range").alias("aside"))
        pairs = _meetings(materialize(_windows(_texts_of(bodies, compared[-1].select("id")).join(aside, "id"), width), "windows"), width)
    if not compared:
        compared = [pairs.select("id", "other", F.array().cast("array<struct<start long, other_start long, size long, similarity long>>").alias("passages"))]
    found = reduce(DataFrame.unionByName, compared).select("id", "other", F.explode("passages").alias("p"))
    return found.select(F.col("id").alias(key), "p.start", (F.col("p.size") + WORDS - 1).alias("n_words"), "other",
                        "p.other_start", "p.similarity").distinct()
