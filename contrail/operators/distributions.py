"""Histograms, grouped densities, box-plot statistics and quantile-bin profiles.

Bin edges come from one small aggregate (a few scalars per group); every row
is then assigned its bin with column arithmetic and counted with a grouped
aggregation, and empty bins are restored from the known bin domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import join_small


def _edge(lo: Column, width: Column, k: Column) -> Column:
    """Left edge of bin k (1-based): lo + (k - 1) * width, evaluated as NumPy does."""
    return (k - 1).cast("double") * width + lo


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of v in [lo, hi]: lo_k <= v < hi_k, with v = hi in the last bin.

    The arithmetic guess is corrected against the bin's own edges, so rounding
    never moves a value across an edge.
    """
    width = (hi - lo) / F.lit(float(bins))
    guess = F.floor((v - lo) / width).cast("int") + 1
    k = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    k = F.when(v < _edge(lo, width, k), k - 1).otherwise(k)
    k = F.when((k < bins) & (v >= _edge(lo, width, k + 1)), k + 1).otherwise(k)
    return F.least(F.greatest(k, F.lit(1)), F.lit(bins))


def _bounds(mn: Column, mx: Column) -> tuple[Column, Column]:
    """Histogram range; a constant column is widened by 0.5 each way."""
    same = mn == mx
    return (F.when(same, mn - 0.5).otherwise(mn), F.when(same, mx + 0.5).otherwise(mx))


def histogram(df: DataFrame, col: str, bins: int = 50, by: Sequence[str] = (),
              with_center: bool = False) -> DataFrame:
    """Equal-width histogram of ``col`` from its minimum to maximum (per group of ``by``).

    Returns bin, lo, hi, n and density = n / (N * (hi - lo)) for every bin
    1..bins (empty bins kept), plus ``total`` = N.  ``with_center`` adds the
    mean and exact median of all values (``mean_value``, ``median_value``).
    Ungrouped, the range is two scalars used as literals; grouped, the
    per-group ranges are a small table joined back with a size check.
    """
    by = list(by)
    v = F.col(col)
    aggs = [F.min(v).cast("double").alias("_mn"), F.max(v).cast("double").alias("_mx"),
            F.count(v).alias("_N")]
    if with_center:
        aggs += [F.avg(v).alias("mean_value"), F.median(v).cast("double").alias("median_value")]
    lo, hi = _bounds(F.col("_mn"), F.col("_mx"))
    if by:
        vals = df.filter(v.isNotNull())
        stats = (vals.groupBy(*by).agg(*aggs).filter(F.col("_N") > 0)
                 .withColumns({"_lo": lo, "_hi": hi}).drop("_mn", "_mx").cache())
        keyed = join_small(vals.select(*by, v.alias("_v")), stats.select(*by, "_lo", "_hi"),
                           on=by, how="inner")
        binned = keyed.withColumn("bin", bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins))
    else:
        # Aggregates skip missing values; a filter would work out a derived ``col`` a second time for each row.
        row = df.agg(*aggs).withColumns({"_lo": lo, "_hi": hi}).collect()[0]
        if not row["_N"]:
            extra = ", mean_value double, median_value double" if with_center else ""
            return df.sparkSession.createDataFrame(
                [], f"bin int, lo double, hi double, n bigint, density double{extra}, total bigint")
        keep = ["_N", "_lo", "_hi"] + (["mean_value", "median_value"] if with_center else [])
        stats = df.sparkSession.range(1).select(*[F.lit(row[c]).alias(c) for c in keep])
        binned = df.select(v.alias("_v"), bin_index(v, F.lit(row["_lo"]), F.lit(row["_hi"]), bins).alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count("_v").alias("n"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))  # groups x bins
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    lo_k = _edge(F.col("_lo"), width, F.col("bin"))
    hi_k = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(_edge(F.col("_lo"), width, F.col("bin") + 1))
    out = (grid.join(counts, on=[*by, "bin"], how="left")
           .withColumns({"lo": lo_k, "hi": hi_k, "n": F.coalesce(F.col("n"), F.lit(0)).cast("long")}))
    out = out.withColumn("density", F.col("n") / (F.col("_N") * (F.col("hi") - F.col("lo"))))
    extra = ["mean_value", "median_value"] if with_center else []
    return out.select(*by, "bin", "lo", "hi", "n", "density", *extra, F.col("_N").alias("total"))


def grouped_density(df: DataFrame, col: str, by: str, lo: float = -50.0, hi: float = 100.0,
                    bins: int = 30) -> DataFrame:
    """Per group, a density histogram of the values within [lo, hi], on the group's own range.

    ``n_all`` is the group's row count before the range filter.
    """
    n_all = df.groupBy(by).agg(F.count(F.lit(1)).alias("n_all"))
    kept = df.filter(F.col(col).between(lo, hi))
    h = histogram(kept, col, bins=bins, by=[by])
    return h.join(n_all, on=by, how="inner").select(by, "bin", "lo", "hi", "n", "density", "n_all")


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Per group: exact quartiles, whiskers at the furthest values within 1.5 IQR, outlier count."""
    v = F.col(col)
    q = (df.groupBy(by).agg(F.count(v).alias("n"), F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"))
         .select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumns({"_lf": F.col("q1") - 1.5 * F.col("iqr"), "_hf": F.col("q3") + 1.5 * F.col("iqr")}))
    q = q.cache()
    j = join_small(df.select(by, v.alias("_v")), q.select(by, "_lf", "_hf"), on=by, how="inner")
    w = j.groupBy(by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).cast("double").alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hf"), F.col("_v"))).cast("double").alias("whisker_high"),
        F.sum(F.when((F.col("_v") < F.col("_lf")) | (F.col("_v") > F.col("_hf")), 1).otherwise(0))
        .cast("long").alias("n_outliers"))
    return q.join(w, on=by, how="inner").select(by, "n", "q1", "median", "q3", "whisker_low",
                                                 "whisker_high", "n_outliers")


def quantile_edges(df: DataFrame, x: str, bins: int = 20) -> list[float]:
    """Distinct exact quantiles of x at 0, 1/bins, ..., 1 (linear interpolation), ascending."""
    probs = [k / bins for k in range(bins + 1)]
    row = df.filter(F.col(x).isNotNull()).agg(F.percentile(F.col(x), probs).alias("e")).collect()[0]
    if row["e"] is None:
        return []
    return sorted(set(float(e) for e in row["e"]))


def quantile_bin_means(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Mean of y per quantile bin of x: bin k holds lo < x <= hi, bin 1 also the minimum.

    Repeated edges are kept once; a constant x gives no rows.  The edges are
    ``bins + 1`` scalars, shipped to the tasks as literals.
    """
    spark = df.sparkSession
    rows = df.filter(F.col(x).isNotNull())
    edges = quantile_edges(rows, x, bins)
    nb = len(edges) - 1
    schema = "bin int, lo double, hi double, n bigint, mean_delay double"
    if nb < 1:
        return spark.createDataFrame([], schema)
    k = F.lit(1)
    for e in edges[1:-1]:
        k = k + F.when(F.col(x) > F.lit(e), 1).otherwise(0)
    g = rows.withColumn("bin", k.cast("int")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_delay"))
    dom = spark.createDataFrame([(i + 1, edges[i], edges[i + 1]) for i in range(nb)],
                                "bin int, lo double, hi double")
    return (dom.join(g, on="bin", how="left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_delay"))
