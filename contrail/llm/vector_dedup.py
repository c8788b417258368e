"""Find near-duplicate vectors by sorted projection passes.

Each pass draws random hyperplanes and sorts the vectors by the sides they lie on, read as one long binary
number, so that similar vectors mostly end up close to each other.  Every vector is compared with a window
of its neighbours.  Links found in any pass join groups; inside a group all links are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.session import broadcast_if_small, materialize, ship_library

WINDOW = 512            # neighbours on each side that a vector is compared with in a pass
STRETCH = 8             # windows that one task's group of rows holds, besides the one shared with the next
BLOCK = 2048            # members of a group compared at a time
BITS = 64               # hyperplanes of a pass
FOUND = 0.95            # share of the links at the limit that the passes should find


def passes_needed(vectors: int, limit: float, window: int = WINDOW, found: float = FOUND) -> int:
    """Passes after which two vectors at the similarity ``limit`` have met with probability ``found``.

    They meet in a pass if they agree in the bits that tell a window from the rest of ``vectors``.
    """
    same_side = 1 - math.acos(limit) / math.pi
    meet = same_side ** max(0.0, math.log2(max(1, vectors) / window))
    return 2 if meet >= 1 else max(2, math.ceil(math.log(1 - found) / math.log(1 - meet)))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length 1 in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)            # keeps squares of extreme components finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions of all vectors of each length, and these as unit rows."""
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, unit_rows(vectors.iloc[at])


def sort_keys(rows: np.ndarray, passes: int) -> np.ndarray:
    """For each row and pass a number whose bits tell the row's side of that pass's hyperplanes."""
    planes = np.random.default_rng(rows.shape[1]).standard_normal((rows.shape[1], passes * BITS))
    sides = np.packbits(rows @ planes > 0, axis=1)
    return sides.view(">i8").astype(np.int64)


def first_linked(rows: np.ndarray, limit: float) -> np.ndarray:
    """For each row the first row that links lead to, itself included."""
    linked = rows @ rows.T >= limit
    np.fill_diagonal(linked, True)
    first = np.arange(len(rows))
    busy = np.flatnonzero(linked.sum(1) > 1)
    linked = linked[np.ix_(busy, busy)]
    while len(busy):
        lower = np.where(linked, first[busy], len(rows)).min(1)
        if (lower == first[busy]).all():
            break
        first[busy] = lower
    return first


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _neighbour_links(vectors: DataFrame, passes: int, limit: float, window: int) -> DataFrame:
    """Links (``a``, ``b``) that join all vectors which windows of any pass find similar."""

    @F.pandas_udf("array<long>")
    def keys(batch: pd.Series) -> pd.Series:
        out = np.empty((len(batch), passes), np.int64)
        for at, unit in by_length(batch):
            out[at] = sort_keys(unit, passes)
        return pd.Series(list(out))

    # Only ids and sort keys are ranked; the vectors then move once for each pass.
    order = ["pass", "kind", "sort", "node"]
    sides = vectors.select("node", "kind", F.posexplode(keys("vector")).alias("pass", "sort"))
    ranked = materialize(sides.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "node", "pass", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "vector-order")
    parts = ranked.groupBy("part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows") - F.col("first")       # one row for each task
    parts = materialize(parts.select("part", before.alias("shift")), "vector-order-parts")
    ranked = ranked.join(broadcast_if_small(parts, parts.count()), "part").select("node", "pass", (F.col("at") + F.col("shift")).alias("at"))

    home = F.floor(F.col("at") / (STRETCH * window))
    shared = (F.col("at") % (STRETCH * window) < window) & (home > 0)           # also neighbours of the stretch before
    stretch = F.explode(F.when(shared, F.array(home, home - 1)).otherwise(F.array(home)))
    placed = vectors.join(broadcast_if_small(ranked, ranked.count()), "node").select(stretch.alias("stretch"), "pass", "at", "kind", "node", "vector")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        found = []
        for _, part in rows.groupby(["pass", "kind"], sort=False):
            unit, nodes = unit_rows(part["vector"]), part["node"].to_numpy()
            for start in range(0, max(1, len(part) - window), window):
                near = slice(start, start + 2 * window)
                first = first_linked(unit[near], limit)
                later = np.flatnonzero(first < np.arange(len(first)))
                found.append(pd.DataFrame({"a": nodes[near][later], "b": nodes[near][first[later]]}))
        return pd.concat(found)

    return placed.groupBy("stretch").applyInPandas(link, "a long, b long")


def _count_links(members: DataFrame, limit: float, block: int) -> DataFrame:
    """How many members of its own group each vector is linked with: (``node``, ``links``).

    Members within half the largest angle of a link from their group's mean direction are all linked with
    each other, which settles tight groups of any size without comparing their members.  Only the other
    members are compared with the whole group, in blocks.
    """
    half = math.acos(limit) / 2 - 1e-6

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, unit in by_length(batch["vector"]):
                at, roots = pd.factorize(batch["root"].iloc[rows])
                sums = np.zeros((len(roots), unit.shape[1]))
                np.add.at(sums, at, unit)
                yield pd.DataFrame({"root": roots, "total": list(sums)})

    def centre(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"root": parts["root"].iloc[:1], "centre": [np.sum(parts["total"].to_list(), axis=0)]})

    @F.pandas_udf("boolean")
    def near(vectors: pd.Series, centres: pd.Series) -> pd.Series:
        close = np.empty(len(vectors), bool)
        for at, unit in by_length(vectors):
            close[at] = (unit * unit_rows(centres.iloc[at])).sum(1) >= math.cos(half)
        return pd.Series(close)

    centres = materialize(members.mapInPandas(add_up, "root long, total array<double>")
                          .groupBy("root").applyInPandas(centre, "root long, centre array<double>"), "vector-centres")
    placed = members.join(broadcast_if_small(centres, centres.count()), "root").withColumn("near", near("vector", "centre"))
    placed = materialize(placed.drop("centre"), "vector-groups")
    sizes = placed.groupBy("root").agg(F.count_if("near").alias("near_rows"), F.count_if(~F.col("near")).alias("far_rows"))
    sizes = materialize(sizes, "vector-group-sizes")
    placed = placed.join(broadcast_if_small(sizes, sizes.count()), "root")
    certain = placed.where("near").select("node", (F.col("near_rows") - 1).alias("links"))

    # Each member outside the core meets every block of its group, and each member every block of those outside.
    blocks = lambda rows: F.ceil(rows / block).cast("int")
    own = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    loose = placed.where("far_rows > 0").withColumns({"far_blocks": blocks(F.col("far_rows")),
                                                      "all_blocks": blocks(F.col("far_rows") + F.col("near_rows"))})
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    far = loose.where(~F.col("near")).select("root", own(F.col("far_blocks")).alias("x"), every(F.col("all_blocks")).alias("y"),
                                             F.lit(True).alias("asks"), "near", "node", "vector")
    whole = loose.select("root", every(F.col("far_blocks")).alias("x"), own(F.col("all_blocks")).alias("y"),
                         F.lit(False).alias("asks"), "near", "node", "vector")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        unit, nodes, core = unit_rows(rows["vector"]), rows["node"].to_numpy(), rows["near"].to_numpy()[~asks]
        linked = (unit[asks] @ unit[~asks].T >= limit) & (nodes[asks][:, None] != nodes[~asks])
        return pd.DataFrame({"node": np.concatenate([nodes[asks], nodes[~asks][core]]),
                             "links": np.concatenate([linked.sum(1), linked.sum(0)[core]])})

    compared = far.unionByName(whole).groupBy("root", "x", "y").applyInPandas(compare, "node long, links long")
    return certain.unionByName(compared).groupBy("node").agg(F.sum("links").alias("links"))


def similar_vectors(vectors: DataFrame, limit: float = 0.93, vector: str = "embedding", key: str = "vec_id",
                    label: str = "label", window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """For each vector its links and its group: (key, ``n_links``, ``component``).

    Two vectors are linked if their labels are equal and not null and their cosine is at least ``limit``.
    ``component`` is the smallest key that links lead to, ``n_links`` the number of other vectors linked
    directly.  A pass compares each vector with ``window`` neighbours on both sides.  The passes are as many
    as it takes to find 95 percent of the links at the very limit, and more of the closer ones; no link below
    it is reported.  ``block`` members of a loose group are compared at a time.

    Keys are whole numbers that tell vectors apart.  Vectors that are null, empty, zero or hold null or
    non-finite components, and those with a null label or key, have no links and are their own component.
    Vectors of different lengths are never linked.  Rows that repeat a key count as one vector, the one of
    them with the smallest components, and get equal results.  An empty table stays empty; other columns
    are ignored.
    """
    ship_library(vectors.sparkSession)
    name = F.col(f"`{key}`")
    rows = vectors.select(name.cast("long").alias("node"), F.col(f"`{vector}`").alias("vector"), F.col(f"`{label}`").alias("label"))
    usable = (rows.where(_usable(F.col("vector")) & F.col("label").isNotNull() & F.col("node").isNotNull())
              .select("node", F.xxhash64("label", F.size("vector")).alias("kind"), "vector"))
    repeated = materialize(usable.groupBy("node").count().where("count > 1").select("node"), "repeated-vectors")
    again = repeated.count()
    if again:
        side = broadcast_if_small(repeated, again)
        one = usable.join(side, "node").groupBy("node").agg(F.min(F.struct("kind", "vector")).alias("v")).select("node", "v.kind", "v.vector")
        usable = usable.join(side, "node", "left_anti").unionByName(one)
    largest = usable.groupBy("kind").count().agg(F.max("count")).first()[0]
    own = vectors.select(name.alias(key))
    if not largest:
        return own.select(key, F.lit(0).cast("long").alias("n_links"), F.col(f"`{key}`").alias("component"))

    links = _neighbour_links(usable, passes_needed(largest, limit, window), limit, window)
    groups = connected_components(links)
    groups = materialize(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()), "vector-components")
    members = usable.join(broadcast_if_small(groups, groups.count()), "node").select("root", "node", "vector")
    counted = groups.join(_count_links(members, limit, block), "node").select(F.col("node").alias("_node"), "root", "links")
    kind = vectors.schema[key].dataType
    return own.join(counted, own[key].cast("long") == counted["_node"], "left").select(
        own[key], F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("root").cast(kind), own[key]).alias("component"))
