"""Shards of bounded size by extendible hashing.

Rows are addressed by the leading bits of a hash.  The directory starts with one shard for everything
and splits a shard on one more bit only while it is over the byte limit, so that a skewed corpus gets
long addresses where it is dense and short ones elsewhere.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import broadcast_if_small, materialize

BITS = 64
FEWEST, MOST, STEP = 8, 20, 8      # address bits that the first pass looks at, and each pass after it


def _leading(bits: Column, count: Column | int) -> Column:
    """The first ``count`` of 64 bits as a number."""
    if isinstance(count, int):
        return F.lit(0).cast("long") if count == 0 else bits if count == BITS else F.shiftrightunsigned(bits, BITS - count)
    return F.when(count == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", bits, F.lit(BITS) - count))


def build_directory(sizes: DataFrame, limit_bytes: int) -> list[tuple[int, DataFrame]]:
    """The directory for rows of (``_bits``, ``_bytes``): for some address lengths, a table of cells and their shards.

    A pass sums the sizes of all cells of one address length and adds them up for every shorter address.
    A cell's shard is the shortest address over it that fits.  Cells that don't fit by themselves are
    looked at again with longer addresses.
    """
    total = sizes.agg(F.sum("_bytes")).first()[0] or 0
    low, high = 0, min(MOST, max(FEWEST, ceil(log2(max(1, total / limit_bytes))) + 3))
    levels, rows = [], sizes
    while True:
        cells = (rows.groupBy(_leading(F.col("_bits"), high).alias("cell"))
                 .agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("rows")))
        first = F.shiftleft("cell", BITS - high) if high < BITS else F.col("cell")
        over = (cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
                .withColumn("prefix", _leading(first, F.col("depth"))))
        sums = over.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        fitting = sums.where((F.col("bytes") <= limit_bytes) | (F.col("rows") == 1))
        shards = (over.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"]).groupBy("cell")
                  .agg(F.min(F.struct("depth", "prefix", "bytes", "rows", F.lit(None).cast("long").alias("fitting"))).alias("shard")))
        level = materialize(cells.join(shards, "cell", "left"), "shard-directory")
        levels.append((high, level.where("shard is not null").select("cell", "shard")))
        dense = level.where("shard is null")
        if dense.isEmpty():
            return levels
        if high == BITS:      # rows that agree in all 64 bits are interchangeable and are dealt out
            fitting = F.greatest(F.lit(1), F.floor(limit_bytes * F.col("rows") / F.col("bytes"))).cast("long")
            shard = F.struct(F.lit(BITS).alias("depth"), F.col("cell").alias("prefix"), "bytes", "rows", fitting.alias("fitting"))
            return [*levels, (BITS, dense.select("cell", shard.alias("shard")))]
        rows = (sizes.withColumn("cell", _leading(F.col("_bits"), high))
                .join(broadcast_if_small(dense.select("cell"), dense.count()), "cell", "left_semi"))
        low, high = high + 1, min(BITS, high + STEP)


def assign_shards(docs: DataFrame, limit_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (its address bits as a string), ``shard_bytes`` and ``shard_rows``.

    The texts of a shard have at most ``limit_bytes`` bytes in UTF-8 together, except that a longer single
    text is a shard of its own.  The first 32 address bits come from ``key`` and the others from the whole
    row, so rows with one key stay together unless they are too many for one shard.

    A null text has 0 bytes and null keys count as one key.  Exact copies of a row that are together over
    the limit are dealt out over several shards, told apart by a suffix.  An empty table stays empty;
    existing columns with the added names are replaced.
    """
    content = F.xxhash64(F.lit(1), F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])), F.col(f"`{text}`"))
    bits = F.shiftleft(F.xxhash64(F.col(f"`{key}`")), 32).bitwiseOR(F.shiftrightunsigned(content, 32))
    # The row travels in a structure, so that its columns can have any names.
    kept = [c for c in docs.columns if c not in ("shard", "shard_bytes", "shard_rows")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), bits.alias("_bits"),
                       F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long").alias("_bytes"))
    sizes = materialize(rows.select("_bits", "_bytes"), "shard-sizes")
    found = F.lit(None)
    levels = build_directory(sizes, limit_bytes)
    for i, (length, level) in enumerate(levels):
        own = level.select(F.col("cell").alias(f"_cell{i}"), F.col("shard").alias(f"_shard{i}"))
        rows = rows.withColumn(f"_cell{i}", _leading(F.col("_bits"), length))
        rows = rows.join(broadcast_if_small(own, level.count()), f"_cell{i}", "left")
        found = F.coalesce(found, F.col(f"_shard{i}"))
    rows = rows.select("row", "_bits", "_bytes", found.alias("_shard"))
    address = F.expr("right(lpad(bin(_shard.prefix), 64, '0'), _shard.depth)")
    whole = rows.where("_shard.fitting is null").select("row.*", address.alias("shard"), F.col("_shard.bytes").alias("shard_bytes"),
                                                        F.col("_shard.rows").alias("shard_rows"))
    if not levels[-1][1].where("shard.fitting is not null").limit(1).count():
        return whole
    # Copies are numbered within each task's rows and cut into runs that fit, so no shard depends on another task.
    copies = rows.where("_shard.fitting is not null").withColumn("_task", F.spark_partition_id())
    number = F.row_number().over(Window.partitionBy("_bits", "_task").orderBy("_bytes"))
    run = F.floor((number - 1) / F.col("_shard.fitting"))
    copies = copies.withColumn("shard", F.concat_ws("-", address, F.col("_task"), run))
    together = Window.partitionBy("shard")
    dealt = copies.select("row.*", "shard", F.sum("_bytes").over(together).alias("shard_bytes"), F.count("*").over(together).alias("shard_rows"))
    return whole.unionByName(dealt)
