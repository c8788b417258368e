"""Exact-size, seeded, partitioning-independent samples and top-k selections.

Every row gets a pseudo-uniform number from a seeded hash of its id.  A
sample of n rows is the n smallest numbers, which does not depend on how the
data is partitioned.  To avoid sorting or shuffling whole groups, rows are
first pre-filtered with a threshold chosen so that, with overwhelming
probability, a little more than n rows per group survive; the count of
survivors is checked and the threshold widened if it ever falls short.  Only
the survivors (about n per group) are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.features import uniform_hash
from contrail.session import join_small


def _threshold(n: int, total: Column | int, slack: float) -> Column | float:
    """Keep-probability giving about n * slack + a few sigma survivors out of ``total``."""
    if isinstance(total, int):
        if total <= 0:
            return 1.0
        want = n * slack + 10.0 * math.sqrt(n) + 50.0
        return min(1.0, want / total)
    want = F.lit(n * slack + 10.0 * math.sqrt(n) + 50.0)
    return F.least(F.lit(1.0), want / total.cast("double"))


def sample_n(df: DataFrame, n: int = 5000, seed: int = 42, id_col: str = "row_id") -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement."""
    keyed = df.withColumn("_u", uniform_hash(seed, id_col))
    total = df.count()
    if total <= n:
        return df
    slack = 1.2
    while True:
        t = _threshold(n, total, slack)
        pre = keyed.filter(F.col("_u") < F.lit(t))
        if t >= 1.0 or pre.count() >= n:
            break
        slack *= 2
    return pre.orderBy("_u", id_col).limit(n).drop("_u")


def capped_group_sample(df: DataFrame, by: str, above: int = 10_000, n: int = 8_000, seed: int = 42,
                        id_col: str = "row_id") -> DataFrame:
    """Groups with more than ``above`` rows contribute exactly ``n`` rows; others stay whole."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("_cnt")).cache()
    keyed = join_small(df.withColumn("_u", uniform_hash(seed, id_col)), counts, on=by, how="inner")
    slack = 1.2
    while True:
        t = _threshold(n, F.col("_cnt"), slack)
        big = F.col("_cnt") > above
        pre = keyed.filter(~big | (F.col("_u") < t))
        short = (pre.filter(big).groupBy(by).agg(F.count(F.lit(1)).alias("_kept"))
                 .filter(F.col("_kept") < n).limit(1).count())
        if short == 0:
            break
        slack *= 2
    rank = F.row_number().over(Window.partitionBy(by).orderBy("_u", id_col))
    ranked = pre.filter(big).withColumn("_r", rank).filter(F.col("_r") <= n).drop("_r")
    return pre.filter(~big).unionByName(ranked).drop("_u", "_cnt")


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a per-task top-k merged once, no full sort)."""
    return df.orderBy(*order).limit(n)
