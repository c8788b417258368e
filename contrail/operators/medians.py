"""Exact medians that stay current as rows arrive.

A median can't be updated from its old value, but it follows from how often each value occurs, and such
counts add up.  Batches count their own values, the counts are merged with those stored, and no earlier row
is read again.  A group's counts hold one row per distinct value, so this suits instrument readings and
other measures with limited resolution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group, ``measure`` (a column of ``cols``) and ``value``, its number of rows ``n``.

    Missing values are counted too, under a null ``value``.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*by, F.inline(cells)).groupBy(*by, "measure", "value").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """The counts of two separate sets of rows, added up."""
    keys = [c for c in first.columns if c != "n"]
    return first.unionByName(second).groupBy(*keys).agg(F.sum("n").alias("n"))


def counted_group_medians(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and measure, the ``median`` of its values and how many are ``missing``.

    A group without any value has a null median.  Groups with a null key are left out, as they match no row
    in a join.
    """
    missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    return (counts.dropna(subset=list(by)).groupBy(*by, "measure")
            .agg(F.percentile("value", 0.5, F.col("n")).alias("median"), missing.alias("missing")))


def counted_column_medians(counts: DataFrame, medians: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """The median of each column once its missing values hold the median of their group."""
    values = counts.select("measure", "value", "n").unionByName(
        medians.select("measure", F.col("median").alias("value"), F.col("missing").alias("n")))
    found = (values.groupBy("measure", "value").agg(F.sum("n").alias("n"))
             .groupBy("measure").agg(F.percentile("value", 0.5, F.col("n")).alias("median")))
    return dict.fromkeys(cols) | {r["measure"]: r["median"] for r in found.collect()}


def one_row_per_group(medians: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Group medians with one column per measure."""
    return medians.groupBy(*by).agg(*[F.max(F.when(F.col("measure") == c, F.col("median"))).alias(c) for c in cols])
