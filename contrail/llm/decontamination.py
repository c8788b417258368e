"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of a few words, and a window can only stand in a document that has
all of its shingles.  The join therefore needs a single shingle per window, and takes the rarest one.
Documents first keep only the stretches whose shingles all occur in some item, judged by a bit table of
fixed size; a stretch too short for any window is dropped.  Where a window's shingle meets a stretch, its
offset says where the window must begin, and its words are compared one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import ALPHANUMERIC, hash_runs, hash_words, in_parts, split_words
from contrail.session import materialize, ship_library

SHINGLE = 5
TABLE_BITS = 22       # the table of known shingles has 2**22 entries, however many items there are


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - TABLE_BITS)


def item_windows(items: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """A row for each distinct (item, window): its words, shingle length and shingles with their offsets.

    An item shorter than a window is a window of its own; an item without words has none.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            rows = []
            for item, body in zip(batch["item"], batch["text"]):
                data, starts, ends = split_words(body or "", ALPHANUMERIC)
                words = [data[a:b].decode() for a, b in zip(starts, ends)]
                hashes = hash_words(data, starts, ends)
                size = min(window, len(words))
                found = {}
                for i in range(len(words) - size + 1 if size else 0):
                    found.setdefault(" ".join(words[i:i + size]), hash_runs(hashes[i:i + size], min(SHINGLE, size)))
                rows += [(item, w, size, min(SHINGLE, size), h.view(np.int64)) for w, h in found.items()]
            yield pd.DataFrame(rows, columns=["item", "window", "size", "shingle", "hashes"])

    rows = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    return rows.mapInPandas(cut, "item string, window string, size int, shingle int, hashes array<long>")


def _stretches(docs: DataFrame, shortest: dict[int, int], table: bytes) -> DataFrame:
    """``docs`` (key, text) as key, n_words and the stretches of words that may hold a window."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(np.frombuffer(zlib.decompress(table), np.uint8)).astype(bool)
        for batch in in_parts(batches):
            rows = []
            for text in batch["text"]:
                data, starts, ends = split_words(text or "", ALPHANUMERIC)
                words, found = hash_words(data, starts, ends), []
                for size, fewest in shortest.items():
                    hashes = hash_runs(words, size)
                    inside = np.concatenate(([False], known[_slots(hashes)], [False]))
                    edges = np.flatnonzero(inside[1:] != inside[:-1])
                    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                        if b - a >= fewest:
                            text_of = [data[starts[i]:ends[i]].decode() for i in range(a, b + size - 1)]
                            found.append({"shingle": size, "first": a, "hashes": hashes[a:b].view(np.int64), "words": text_of})
                rows.append((len(starts), found))
            out = pd.DataFrame(rows, columns=["n_words", "stretches"])
            yield pd.concat([batch[["key"]].reset_index(drop=True), out], axis=1)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInPandas(scan, f"key {kind}, n_words long, stretches "
                                  "array<struct<shingle int, first int, hashes array<long>, words array<string>>>")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5, key: str = "doc_id",
                       text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each row of ``docs``: key, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.  ``n_hit`` counts the
    words inside any occurrence of a ``window``-word passage of an item (of the whole item if it is
    shorter); ``items`` are the sorted keys, as strings, of the items with such passages.  A document is
    contaminated if at least ``min_percent`` percent of its words, and at least one, are hit.

    Null and empty texts have no words and no hits; null item keys are left out of ``items``; repeated rows
    are judged each.  Without documents the result is empty, without items nothing is hit.
    """
    ship_library(docs.sparkSession)
    windows = materialize(item_windows(items, window, item_key, item_text), "item-windows")
    shortest = {r[0]: r[1] for r in windows.groupBy("shingle").agg(F.min(F.size("hashes"))).collect()}   # SHINGLE rows at most
    table = np.zeros(1 << TABLE_BITS, bool)
    slots = windows.select(F.explode("hashes").alias("hash")).select(F.shiftrightunsigned("hash", 64 - TABLE_BITS).alias("slot"))
    table[slots.distinct().toPandas()["slot"].to_numpy(np.int64)] = True      # at most the table's size
    packed = zlib.compress(np.packbits(table).tobytes())
    rows = _stretches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shortest, packed)
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "stretches")

    stretches = rows.select("row", F.explode("stretches").alias("s")).select("row", "s.*")
    counts = stretches.select(F.explode("hashes").alias("hash")).groupBy("hash").count()
    distinct = windows.select("window", "size", "shingle", "hashes").dropDuplicates(["window"])
    rarest = (distinct.select("window", "size", "shingle", F.size("hashes").alias("n"), F.posexplode("hashes").alias("offset", "hash"))
              .join(counts, "hash").groupBy("window", "size", "shingle", "n")
              .agg(F.count("*").alias("present"), F.min(F.struct("count", "hash", "offset")).alias("rarest"))
              .where("present = n")      # a shingle that no document has rules the window out
              .select("window", "size", "shingle", "rarest.hash", "rarest.offset"))
    # Each shingle takes along the words that a window around it can cover.
    reach = window - 1
    nearby = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"), F.slice(
        "words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + SHINGLE)).alias("words")))
    places = stretches.select("row", "shingle", "first", F.explode(nearby).alias("p")).select("row", "shingle", "first", "p.*")
    start = F.col("at") - F.col("offset")
    within = start - F.greatest(F.col("at") - reach, F.lit(0))
    hits = (places.join(rarest, ["hash", "shingle"]).where(start >= 0)
            .where(F.array_join(F.slice("words", within + 1, F.col("size")), " ") == F.col("window"))
            .select("row", (F.col("first") + start).alias("start"), "size", "window"))
    hits = materialize(hits, "item-hits")

    def extend(done, span):
        end = span["start"] + span["size"]
        return F.struct((done["n"] + F.greatest(end - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
                        F.greatest(done["end"], end).alias("end"))
    spans = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans"))
    covered = spans.select("row", F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), extend)["n"].cast("long").alias("n_hit"))
    owners = (hits.select("row", "window").distinct().join(windows.select("window", "item"), "window")
              .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (rows.select("row", "key", "n_words").join(covered, "row", "left").join(owners, "row", "left")
            .select(F.col("key").alias(key), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated")))
