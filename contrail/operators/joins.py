"""Validated many-to-one enrichment joins and domain densification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import BROADCAST_ROW_LIMIT, broadcast_if_small


class DuplicateKeyError(ValueError):
    """A dimension that must be unique on its join key holds repeated keys."""

    def __init__(self, keys: list[tuple], total: int):
        self.keys, self.total = keys, total
        more = f" (the first {len(keys)} of {total}; duplicate_keys() gives them all)" if total > len(keys) else ""
        super().__init__(f"join keys with different rows: {keys}{more}")


def _keys_present(on: Sequence[str]):
    cond = F.lit(True)
    for c in on:
        cond = cond & F.col(c).isNotNull()
    return cond


def duplicate_keys(dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keys held by two or more stored rows, with ``copies`` (rows) and ``versions`` (distinct rows).

    Null keys never form a row.
    """
    on = list(on)
    whole = F.struct(*[F.col(c) for c in dim.columns])
    return (dim.filter(_keys_present(on)).groupBy(*on)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("versions"))
            .filter(F.col("copies") > 1))


def unique_dimension(dim: DataFrame, on: Sequence[str], show: int = 20) -> tuple[DataFrame, int]:
    """Collapse exact repeats of a dimension and check it is unique on ``on``.

    Returns the de-duplicated dimension (cached for the join) and its row count.
    Raises :class:`DuplicateKeyError` listing offending keys when two different
    rows share a non-null key.  One aggregation job on the dimension.
    """
    on = list(on)
    distinct = dim.dropDuplicates().cache()
    per_key = distinct.groupBy(*on).count()
    row = per_key.agg(
        F.sum("count").alias("rows"),
        F.sum(F.when((F.col("count") > 1) & _keys_present(on), 1).otherwise(0)).alias("dups"),
    ).collect()[0]
    rows, dups = int(row["rows"] or 0), int(row["dups"] or 0)
    if dups:
        bad = (per_key.filter((F.col("count") > 1) & _keys_present(on))
               .orderBy(*on).limit(show).collect())
        raise DuplicateKeyError([tuple(r[c] for c in on) for r in bad], dups)
    return distinct, rows


def enrich_left(facts: DataFrame, dim: DataFrame, on: Sequence[str], validate: bool = True,
                row_limit: int = BROADCAST_ROW_LIMIT, matched: str | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Left equi-join of facts to a many-to-one dimension; the fact row count is unchanged.

    With ``validate`` the dimension is de-duplicated and checked first (rows
    with a null key cannot match, as in SQL).  The dimension is broadcast only
    when its checked row count is within ``row_limit`` and its estimated size
    within the byte bound; otherwise Spark shuffles.
    ``columns`` are the dimension's columns to attach (default: all); the check
    still compares whole rows.
    ``matched`` names an optional boolean column that is true when a row matched.
    """
    on = list(on)
    if validate:
        dim, n = unique_dimension(dim, on)
    else:
        n = dim.count()
    if columns is not None:
        dim = dim.select(*on, *columns)
    if matched:
        dim = dim.withColumn(matched, F.lit(True))
    side = broadcast_if_small(dim, n, row_limit)
    out = facts.join(side, on=on, how="left")
    if matched:
        out = out.withColumn(matched, F.coalesce(F.col(matched), F.lit(False)))
    return out


def densify(spark: SparkSession, df: DataFrame, key: str, lo: int, hi: int) -> DataFrame:
    """One row for each integer key in [lo, hi]; absent keys get nulls (not zeros).

    ``df`` is an aggregate keyed by ``key``, so both sides are small.
    """
    domain = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(key))
    return domain.join(df, on=key, how="left")
