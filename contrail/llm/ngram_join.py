"""Find near-duplicate documents by an exact Jaccard join of their word shingles.

Documents with equal shingle sets form one node.  Two sets that overlap enough must share one of the first
few shingles in any fixed order, so nodes meet in groups that share such a shingle; the order puts shingles
that many documents have last, which keeps the groups small.  In the group of the first shingle that two sets
share, neither has more of the other's shingles than it has from this one on (``ahead``), which rules out most
pairs that meet by chance.

A first pass links each node to the first node of the group that it shares most with.  That already joins
large families of copies, without pairs among them.  What it leaves apart is settled by signature trees:
within a group, nodes are the leaves of a tree whose inner nodes hold the OR of their bitmaps and the range
of their sizes.  The tree is walked against itself, and a pair of branches is dropped when even the largest
possible overlap is too small.  Pairs that remain are compared shingle by shingle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.words import in_parts, text_shingles
from contrail.session import broadcast_if_small, materialize, ship_library

WORDS = 5
SLOT_BITS = 20                # counters of common shingles
SIGNATURE = 1024              # bits of a node's bitmap
FAN = 8                       # children of a tree node
GROUP = 2048                  # nodes that one tree holds; larger groups are split into pairs of parts


def common_shingles(docs: DataFrame) -> bytes:
    """How common the shingles of each slot are, as packed powers of two; 0 for all but the commonest.

    Each task counts into a table of fixed size and reports only slots well above its mean.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        waiting, size = [], 0
        for batch in in_parts(batches):
            for text in batch["text"]:
                waiting.append(text_shingles(text, WORDS))
                size += len(waiting[-1])
                if size > 1 << SLOT_BITS:
                    total += np.bincount(_slots(np.concatenate(waiting)), minlength=len(total))
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(_slots(np.concatenate(waiting)), minlength=len(total))
        common = np.flatnonzero(total >= 12 + 4 * total.mean())
        yield pd.DataFrame({"slot": common, "n": total[common]})

    counts = docs.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    levels[counts["slot"].to_numpy(np.int64)] = np.log2(counts["n"].to_numpy(float)).astype(np.uint8)
    return zlib.compress(levels.tobytes())


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@lru_cache(maxsize=2)
def _levels(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def prefix_size(count: int, percent: int) -> int:
    """So many first shingles of a set hold one of any set whose Jaccard similarity reaches ``percent``."""
    return count - -(-percent * count // 100) + 1 if count else 0


def prefix_length(size: str, percent: int) -> Column:
    """``prefix_size`` as a column."""
    return F.col(size) - F.ceil(percent * F.col(size) / 100) + 1


def bitmap(found: np.ndarray, size: int) -> np.ndarray:
    """``size`` bits, a power of two, with those set that the shingles' last bits name."""
    bits = np.zeros(size, np.uint8)
    bits[(found & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits)


def long_signature(found: np.ndarray) -> bytes | None:
    """A bitmap with two bits or more for each shingle of a long text; None if ``SIGNATURE`` bits are that many."""
    size = 1 << (2 * len(found) - 1).bit_length() if len(found) else 0
    return bitmap(found, size).tobytes() if size > SIGNATURE else None


def most_overlap(left: bytes, left_size: int, right: bytes, right_size: int) -> int:
    """How many shingles two sets with these long signatures can share at most."""
    a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    width = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(x.reshape(-1, width)) for x in (a, b))      # a longer bitmap folds onto a shorter one
    hidden = min(left_size - int(np.bitwise_count(a).sum()), right_size - int(np.bitwise_count(b).sum()))
    return int(np.bitwise_count(a & b).sum()) + hidden


def _features(docs: DataFrame, percent: int, common: bytes) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = _levels(common)
        for batch in in_parts(batches):
            rows = []
            for text in batch["text"]:
                found = text_shingles(text, WORDS)
                order = np.argsort(levels[_slots(found)], kind="stable")[:prefix_size(len(found), percent)]
                digest = blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
                rows.append((digest, len(found), found[order].view(np.int64), bitmap(found, SIGNATURE).tobytes(), long_signature(found)))
            out = pd.DataFrame(rows, columns=["digest", "size", "prefix", "bits", "signature"])
            yield pd.concat([batch[["key", "text_hash"]], out], axis=1)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInPandas(describe, f"key {kind}, text_hash long, digest binary, size int, prefix array<long>, bits binary, signature binary")


def _possible(low: np.ndarray, high: np.ndarray, ahead: np.ndarray, bits: np.ndarray, hidden: np.ndarray, a: np.ndarray,
              b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of the nodes ``a`` can reach the similarity with sets of the nodes ``b``.

    ``low`` and ``high`` bound the sizes of a node's sets, and they overlap by ``ahead`` at most.  Several
    shingles may share a bit, so a set can overlap by ``hidden`` more than its bits show.
    """
    close = ((100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
             & ((100 + percent) * np.minimum(ahead[a], ahead[b]) >= percent * (low[a] + low[b])))
    a, b = a[close], b[close]
    overlap = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
    close[close] = (100 + percent) * overlap >= percent * (low[a] + low[b])
    return close


def _hidden(sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)


class SignatureTree:
    """Sets as leaves; above them nodes with the OR of their bitmaps and the range of their sizes."""

    def __init__(self, sizes: np.ndarray, ahead: np.ndarray, bits: np.ndarray, percent: int):
        self.percent, self.order = percent, np.argsort(sizes, kind="stable")
        sizes, ahead, bits = sizes[self.order], ahead[self.order], bits[self.order]
        self.levels = [(sizes, sizes, ahead, bits, _hidden(sizes, bits))]
        while len(self.levels[-1][0]) > 1:
            low, high, ahead, bits, hidden = self.levels[-1]
            at = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(ahead, at),
                                np.bitwise_or.reduceat(bits, at), np.maximum.reduceat(hidden, at)))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of sets that may be similar, each pair once, in blocks."""
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                yield self.order[a], self.order[b]
                continue
            if len(a) > 4096:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            i, j = np.divmod(np.arange(FAN * FAN), FAN)
            a, b = (a[:, None] * FAN + i).ravel(), (b[:, None] * FAN + j).ravel()
            count = len(self.levels[level - 1][0])
            ahead = (a < count) & (b < count) & ((a < b) if level == 1 else (a <= b))
            a, b = a[ahead], b[ahead]
            keep = _possible(*self.levels[level - 1], a, b, self.percent)
            if keep.any():
                waiting.append((level - 1, a[keep], b[keep]))


def _tree_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different components that may be similar, from one signature tree for each group.

    A group that fits under one tree node has nothing to prune; such groups are compared side by side.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            nodes, roots, owner = (rows[c].to_numpy() for c in ("node", "root", "group"))
            sizes, ahead = rows["size"].to_numpy(np.int64), rows["ahead"].to_numpy(np.int64)
            bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            counts = np.diff(np.append(starts, len(rows)))
            small = np.repeat(counts <= FAN, counts)
            found, hidden = [], _hidden(sizes, bits)
            for step in range(1, min(FAN, len(rows))):
                a = np.flatnonzero(small[:-step] & (owner[:-step] == owner[step:]))
                a = a[_possible(sizes, sizes, ahead, bits, hidden, a, a + step, percent)]
                found.append((a, a + step))
            for start, count in zip(starts[counts > FAN], counts[counts > FAN]):
                tree = SignatureTree(*(x[start:start + count] for x in (sizes, ahead, bits)), percent)
                found += [(a + start, b + start) for a, b in tree.pairs()]
            for a, b in found:
                apart = roots[a] != roots[b]
                if apart.any():
                    yield pd.DataFrame({"a": np.minimum(nodes[a[apart]], nodes[b[apart]]), "b": np.maximum(nodes[a[apart]], nodes[b[apart]])})

    return groups.mapInPandas(walk, "a long, b long")


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows, sorted by ``group``, in parts that end between groups."""
    rest = None
    for batch in batches:
        if len(batch):
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.argmax(batch["group"].to_numpy() == batch["group"].iloc[-1]))
            if last:
                yield batch.iloc[:last].reset_index(drop=True)
            rest = batch.iloc[last:].reset_index(drop=True)
    if rest is not None:
        yield rest


def _possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` without those of long texts whose signatures overlap too little.

    ``SIGNATURE`` bits say little about long texts, which are the dearest to bring together.
    """
    @F.pandas_udf("boolean")
    def possible(left: pd.Series, left_size: pd.Series, right: pd.Series, right_size: pd.Series) -> pd.Series:
        return pd.Series([a is None or b is None or (100 + percent) * most_overlap(a, int(m), b, int(n)) >= percent * (m + n)
                          for a, m, b, n in zip(left, left_size, right, right_size)], dtype=bool)

    known = nodes.where("signature is not null").select("node", "size", "signature")
    side = lambda name: known.select(F.col("node").alias(name), F.struct("signature", "size").alias(f"of_{name}"))
    both = pairs.distinct().join(side("a"), "a", "left").join(side("b"), "b", "left")
    return both.where(possible("of_a.signature", "of_a.size", "of_b.signature", "of_b.size")).select("a", "b")


def _texts(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The text of each of the ``nodes``, looked up in ``rows`` by key and hash; repeated rows count once."""
    wanted = nodes.select("node", F.col("key").alias("node_key"), F.col("text_hash").alias("node_hash"))
    same = F.col("key").eqNullSafe(F.col("node_key")) & (F.col("text_hash") == F.col("node_hash"))
    return rows.join(broadcast_if_small(wanted, wanted.count()), same).groupBy("node").agg(F.any_value("text").alias("text"))


def _similar(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets reach the similarity, by comparing the sets themselves."""
    pairs = materialize(_possible_pairs(pairs, nodes, percent), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    paired = nodes.select("node", "key", "text_hash").join(broadcast_if_small(needed, needed.count()), "node", "left_semi")
    texts = materialize(_texts(rows, paired), "pair-texts")

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = lru_cache(maxsize=64)(lambda text: text_shingles(text, WORDS))
        out = []
        for x, y in zip(left, right):
            a, b = sets(x), sets(y)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    found = pairs.join(side("a"), "a").join(side("b"), "b").where(alike("text_a", "text_b"))
    return materialize(found.select("a", "b"), "similar")


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: key, ``n_shingles`` and ``component``, the smallest key that it is linked to.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  Documents are linked if the
    Jaccard similarity of their sets of five-word shingles is at least ``percent`` percent, and belong to
    the component of all documents that links lead to.  A shorter text is one shingle.

    Null and empty texts have no shingles and are linked with nothing.  Repeated rows are linked with each
    other.  A null key takes part; a component of null keys alone has a null ``component``.  An empty table
    stays empty.

    ``docs`` is read four times, so that its texts needn't be stored again: write it out first if it is dear
    to compute or differs from one reading to the next.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    described = _features(rows, percent, common_shingles(rows.select("text")))
    features = materialize(described.withColumn("node", F.monotonically_increasing_id()), "shingles")
    nodes = features.where("digest is not null")
    # One row stands for all with the same shingles.  Its number takes far less room in a shuffle than the digest.
    firsts = materialize(nodes.groupBy("digest").agg(F.min("node").alias("node"), F.min("key").alias("first")), "distinct-sets")
    single = nodes.select("node", "size", "prefix").join(broadcast_if_small(firsts.select("node"), firsts.count()), "node", "left_semi")

    meets = (single.select("node", "size", F.posexplode("prefix").alias("at", "shingle"))
             .select("shingle", "node", "size", (F.col("size") - F.col("at")).alias("ahead")).repartition("shingle"))
    # The counts use every column of ``meets``, so Spark shuffles it once for both sides of the join.
    counts = meets.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"),
                                          F.min("ahead").alias("ahead"), F.sum("size").alias("sizes"))
    useful = (F.col("n") > 2) | ((100 + percent) * F.col("ahead") >= percent * F.col("sizes"))
    shared = counts.where((F.col("low") != F.col("high")) & useful).select("shingle")
    met = materialize(meets.join(shared, "shingle"), "shared-shingles")
    # The text that others were copied from has no edits of its own, so the most of its shingles are shared.
    typical = met.groupBy("node", "size").agg((F.count("*") / prefix_length("size", percent)).alias("typical"))
    heads = (met.join(typical, ["node", "size"]).groupBy("shingle")
             .agg(F.max(F.struct("typical", "node", "size")).alias("head")))
    fits = (100 * F.least("size", "head.size") >= percent * F.greatest("size", "head.size")) & (F.col("node") != F.col("head.node"))
    best = (met.join(heads, "shingle").where(fits).groupBy("node", F.col("head.node").alias("head"))
            .agg(F.count("*").alias("n"), F.first("head.typical").alias("typical"))
            .groupBy("node").agg(F.max(F.struct("typical", "n", "head")).alias("best")))
    links = _similar(best.select(F.col("node").alias("a"), F.col("best.head").alias("b")), nodes, rows, percent)
    roots = connected_components(links)

    placed = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = (placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
             .where("low != high").select("shingle", "n"))
    parts = F.ceil(F.col("n") / GROUP).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    spread = (placed.join(mixed, "shingle").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumn("group", F.xxhash64("shingle", F.least("part", "other"), F.greatest("part", "other"))))
    groups = spread.select("group", "node", "root", "size", "ahead").join(nodes.select("node", "bits"), "node").repartition("group").sortWithinPartitions("group")
    more = _similar(_tree_pairs(groups, percent), nodes, rows, percent)
    roots = connected_components(links.unionByName(more))

    named = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("first").alias("component"))
    component = named.join(least, "root").select("digest", "component")
    out = features.select("key", "digest", "size").join(component, "digest", "left")
    return out.select(F.col("key").alias(key), F.col("size").cast("long").alias("n_shingles"),
                      F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("component")).alias("component"))
