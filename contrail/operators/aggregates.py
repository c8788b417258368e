"""Grouped and global delay summaries.

Each summary is one aggregation (partial aggregation map-side, a shuffle of
at most one row per group and task); overlapping condition summaries are
computed as conditional aggregates in a single pass and unpivoted with
``stack``, never by exploding rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.features import label_codes
from contrail.operators.joins import densify


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _pct(cond: Column) -> Column:
    return (F.avg(F.when(cond, 1.0).otherwise(0.0)) * 100.0)


def overview(df: DataFrame) -> DataFrame:
    """Rows, first and last month, sorted distinct origins joined by ", ", distinct carriers.

    The origin set is built map-side per task and merged once; it holds one
    entry per airport code, not per row.
    """
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.min("month").alias("first_month"),
                  F.max("month").alias("last_month"),
                  F.array_join(F.array_sort(F.collect_set("origin")), ", ").alias("origins"),
                  F.count_distinct("carrier").alias("n_carriers"))


def describe(df: DataFrame, y: str = "arr_delay") -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of ``y``."""
    q = F.percentile(F.col(y), [0.25, 0.5, 0.75])
    return (df.agg(F.count(y).alias("n"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"),
                   F.min(y).cast("double").alias("min"), q.alias("_q"),
                   F.max(y).cast("double").alias("max"))
            .select("n", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max"))


def threshold_shares(df: DataFrame, y: str = "arr_delay", early: float = 0.0,
                     severe: float = 60.0) -> DataFrame:
    """Percent of rows early (y < early) and severely late (y > severe)."""
    return df.agg(_pct(F.col(y) < early).alias("pct_early"), _pct(F.col(y) > severe).alias("pct_severe"))


def grouped_stats(df: DataFrame, by: str | Sequence[str], y: str = "arr_delay",
                  std: bool = True) -> DataFrame:
    """Count, mean and sample std (null when n = 1) of ``y`` per group."""
    by = [by] if isinstance(by, str) else list(by)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_delay")]
    if std:
        aggs.append(F.stddev_samp(y).alias("std_delay"))
    return df.groupBy(*by).agg(*aggs)


def stats_by_month(df: DataFrame, y: str = "arr_delay", band: float = 0.5) -> DataFrame:
    """Monthly stats with a band of mean -/+ band * std (not a confidence interval)."""
    g = grouped_stats(df, "month", y)
    return g.withColumns({"band_low": F.col("mean_delay") - F.col("std_delay") * band,
                          "band_high": F.col("mean_delay") + F.col("std_delay") * band})


def stats_by_weekday(df: DataFrame, y: str = "arr_delay") -> DataFrame:
    """Per weekday: count, mean, the unweighted mean of the weekday means, and a flag above it."""
    g = grouped_stats(df, "dow", y, std=False)
    # At most seven rows: a window over the whole aggregate is fine here.
    mom = F.avg("mean_delay").over(Window.partitionBy())
    return (g.withColumn("mean_of_means", mom)
            .withColumn("above_average", F.col("mean_delay") > F.col("mean_of_means")))


def stats_by_peak(df: DataFrame, y: str = "arr_delay", error: float = 0.1) -> DataFrame:
    """Peak / off-peak stats with an error bar of error * std (not a standard error)."""
    g = grouped_stats(df, "is_peak", y)
    return g.withColumn("error_bar", F.col("std_delay") * error)


def mean_by_hour(df: DataFrame, y: str = "arr_delay", hour: str = "dep_hour") -> DataFrame:
    """Count and mean per departure hour, always 24 rows (n 0 and mean null when empty)."""
    g = grouped_stats(df, hour, y, std=False)
    d = densify(df.sparkSession, g, hour, 0, 23)
    return d.select(hour, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_delay")


def flag_contrast(df: DataFrame, flags: Sequence[str], y: str = "arr_delay") -> DataFrame:
    """Per flag: rows set, share of all rows, mean when set and mean when that flag is unset.

    A flag never set gives no row.
    """
    aggs = [F.count(F.lit(1)).alias("_all")]
    for f in flags:
        aggs += [_count_if(F.col(f) == 1).alias(f"{f}__n"),
                 F.avg(F.when(F.col(f) == 1, F.col(y))).alias(f"{f}__set"),
                 F.avg(F.when(F.col(f) == 0, F.col(y))).alias(f"{f}__unset")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__n`, `{f}__set`, `{f}__unset`" for f in flags)
    long = wide.selectExpr("_all", f"stack({len(flags)}, {stack}) as (flag, n_set, mean_set, mean_unset)")
    return (long.filter(F.col("n_set") > 0)
            .select("flag", "n_set", (F.col("n_set") * 100.0 / F.col("_all")).alias("share_pct"),
                    "mean_set", "mean_unset"))


def conditions(flags: Sequence[str]) -> list[tuple[str, Column]]:
    """'normal' (every flag 0) followed by one condition per flag (flag = 1); they overlap."""
    normal = F.lit(True)
    for f in flags:
        normal = normal & (F.col(f) == 0)
    return [("normal", normal)] + [(f, F.col(f) == 1) for f in flags]


def _condition_long(df: DataFrame, flags: Sequence[str], by: Sequence[str], y: str) -> DataFrame:
    conds = conditions(flags)
    aggs = []
    for name, cond in conds:
        aggs += [_count_if(cond).alias(f"{name}__n"), F.avg(F.when(cond, F.col(y))).alias(f"{name}__m")]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}__n`, `{name}__m`" for name, _ in conds)
    return wide.selectExpr(*[f"`{b}`" for b in by], f"stack({len(conds)}, {stack}) as (condition, n, mean_delay)")


def condition_summary(df: DataFrame, flags: Sequence[str], y: str = "arr_delay") -> DataFrame:
    """Count and mean for 'normal' and each flag's condition; always 1 + len(flags) rows."""
    return _condition_long(df, flags, [], y)


def condition_summary_by(df: DataFrame, flags: Sequence[str], by: str | Sequence[str],
                         y: str = "arr_delay") -> DataFrame:
    """``condition_summary`` within each group; always 1 + len(flags) rows per group."""
    by = [by] if isinstance(by, str) else list(by)
    return _condition_long(df, flags, by, y)


def condition_interaction(df: DataFrame, flags: Sequence[str], by: str = "is_peak",
                          y: str = "arr_delay") -> DataFrame:
    """Conditions crossed with ``by``; empty cells give no row."""
    return (_condition_long(df, flags, [by], y).filter(F.col("n") > 0)
            .select("condition", by, "n", "mean_delay"))


def interaction_pivot(df: DataFrame, flags: Sequence[str], by: str = "is_peak",
                      y: str = "arr_delay", fill: float = 0.0) -> DataFrame:
    """One row per condition with off-peak and peak means; an empty cell shows ``fill``."""
    conds = conditions(flags)
    aggs = []
    for name, cond in conds:
        for v, tag in ((0, "off"), (1, "on")):
            aggs.append(F.avg(F.when(cond & (F.col(by) == v), F.col(y))).alias(f"{name}__{tag}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}__off`, `{name}__on`" for name, _ in conds)
    long = wide.selectExpr(f"stack({len(conds)}, {stack}) as (condition, offpeak_mean, peak_mean)")
    return long.select("condition", F.coalesce("offpeak_mean", F.lit(fill)).alias("offpeak_mean"),
                       F.coalesce("peak_mean", F.lit(fill)).alias("peak_mean"))


def labelled_summaries(df: DataFrame, dims: Mapping[str, Mapping[int, str]],
                       y: str = "arr_delay") -> DataFrame:
    """Count and mean per code of several dimensions in one pass (grouping sets), with labels."""
    names = list(dims)
    g = df.groupingSets([[F.col(d)] for d in names], *names).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_delay"),
        *[F.grouping(d).alias(f"__g_{d}") for d in names])
    # Each row of the result belongs to the one dimension that it is grouped by.
    own = lambda value: F.coalesce(*[F.when(F.col(f"__g_{d}") == 0, value(d)) for d in names])
    return g.select(own(F.lit).alias("dimension"), own(lambda d: F.col(d).cast("int")).alias("code"),
                    own(lambda d: label_codes(F.col(d).cast("int"), dims[d])).alias("label"), "n", "mean_delay")


def shares_by(df: DataFrame, by: Sequence[str], y: str = "arr_delay") -> DataFrame:
    """Per group: rows, percent more than an hour late and percent early."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), _pct(F.col(y) > 60).alias("pct_severe"),
                               _pct(F.col(y) < 0).alias("pct_early"))
