"""Scoring and residual diagnostics as Spark expressions with literal coefficients.

Predictions never leave the executors: each model becomes one linear column
expression (inside whole-stage code generation), and per-row diagnostics are
aggregates over those columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.stats import normal_quantile
from contrail.operators.sampling import sample_n
from contrail.regression.design import linear_predictor
from contrail.regression.inference import Z_95
from contrail.regression.ols import OlsFit
from contrail.session import ship_library


def prediction(fit: OlsFit, strict: bool = True) -> Column:
    """The model's linear prediction; with ``strict`` an unseen category level fails the job."""
    levels = {c: lv for c, lv in fit.levels.items() if lv} if strict else None
    return linear_predictor(fit.design, fit.beta, levels)


def predict(df: DataFrame, fits: Mapping[str, OlsFit], prefix: str = "pred_", strict: bool = True) -> DataFrame:
    """Add one prediction column per model (``pred_<name>``)."""
    return df.withColumns({f"{prefix}{name}": prediction(f, strict) for name, f in fits.items()})


def holdout_metrics(test: DataFrame, fits: Mapping[str, OlsFit], y: str = "arr_delay") -> DataFrame:
    """Test count, RMSE and MAE of every model in one aggregate; error = actual - predicted."""
    aggs = [F.count(F.lit(1)).alias("n_test")]
    for name, f in fits.items():
        e = F.col(y) - prediction(f)
        aggs += [F.sqrt(F.avg(e * e)).alias(f"{name}__rmse"), F.avg(F.abs(e)).alias(f"{name}__mae")]
    wide = test.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__rmse`, `{n}__mae`" for n in fits)
    return wide.selectExpr("n_test", f"stack({len(fits)}, {stack}) as (model, test_rmse, test_mae)")


def residuals(df: DataFrame, fit: OlsFit, y: str = "arr_delay", strict: bool = False) -> DataFrame:
    """Rows with ``fitted`` and ``residual`` columns (``strict``: unseen levels fail the job)."""
    return df.withColumn("fitted", prediction(fit, strict=strict)).withColumn("residual", F.col(y) - F.col("fitted"))


def residual_table(train: DataFrame, fit: OlsFit, y: str = "arr_delay", id_col: str = "row_id") -> DataFrame:
    """Fitted value, residual, residual / sample std of residuals, and |std_resid| > 2."""
    r = residuals(train, fit, y)
    s = r.agg(F.stddev_samp("residual").alias("s")).collect()[0]["s"]
    std = F.col("residual") / F.lit(s) if s else F.lit(None).cast("double")
    return r.select(id_col, "fitted", "residual", std.alias("std_resid"),
                    (F.abs(std) > 2).alias("beyond_2"))


def error_table(test: DataFrame, fit: OlsFit, y: str = "arr_delay", id_col: str = "row_id") -> DataFrame:
    """Per test row: error = actual - predicted, its absolute value and the overall mean error."""
    e = test.withColumn("error", F.col(y) - prediction(fit))
    m = e.agg(F.avg("error").alias("m")).collect()[0]["m"]
    return e.select(id_col, y, "error", F.abs("error").alias("abs_error"),
                    F.lit(m).cast("double").alias("mean_error"))


def trend_line(df: DataFrame, y: str, x: str) -> tuple[float | None, float | None]:
    """Least-squares slope and intercept of y on x (one aggregate)."""
    row = df.agg(F.regr_slope(F.col(y), F.col(x)).alias("b"), F.regr_intercept(F.col(y), F.col(x)).alias("a")).collect()[0]
    return row["b"], row["a"]


def normal_qq(values: DataFrame, col: str, n: int = 5000, seed: int = 42, id_col: str = "row_id") -> DataFrame:
    """Sorted sample of ``col`` against standard normal quantiles (Filliben positions), with a fitted line.

    The sample has at most ``n`` rows, so ranking it in one window is bounded.
    """
    s = sample_n(values.select(id_col, col), n=n, seed=seed, id_col=id_col)
    m = s.count()
    pos = F.row_number().over(Window.orderBy(F.col(col), F.col(id_col)))
    last = 0.5 ** (1.0 / m) if m else 0.5
    i = F.col("position").cast("double")
    u = (F.when(F.col("position") == m, F.lit(last))
         .when(F.col("position") == 1, F.lit(1.0 - last))
         .otherwise((i - 0.3175) / (m + 0.365)))
    qq = (s.withColumn("position", pos)
          .select(F.col("position").cast("int").alias("position"),
                  normal_quantile(u).alias("theoretical"), F.col(col).alias("sample")).cache())
    slope, icpt = trend_line(qq, "sample", "theoretical")
    return qq.withColumns({"slope": F.lit(slope).cast("double"), "intercept": F.lit(icpt).cast("double")})


def durbin_watson(df: DataFrame, residual_cols: Sequence[str], order: Sequence[Column],
                  partitions: int | None = None) -> dict[str, float | None]:
    """Durbin-Watson statistic of each residual column in a total row order.

    The rows are range-partitioned on the order (the unique id last, so a hot
    key still splits), sorted within partitions, and each task returns its
    sum of squared successive differences plus its first and last residuals;
    the boundaries between neighbouring partitions are stitched on the driver
    from one small row per partition.
    """
    ship_library(df.sparkSession)
    cols = list(residual_cols)
    nparts = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rp = df.repartitionByRange(nparts, *order).sortWithinPartitions(*order).select(*cols)

    def part_stats(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        first = last = None
        acc = np.zeros((len(cols), 2))
        for pdf in batches:
            e = pdf[cols].to_numpy(dtype=np.float64)
            if not len(e):
                continue
            if last is not None:
                d0 = e[0] - last
                acc[:, 0] += d0 * d0
            d = np.diff(e, axis=0)
            acc[:, 0] += (d * d).sum(axis=0)
            acc[:, 1] += (e * e).sum(axis=0)
            if first is None:
                first = e[0].copy()
            last = e[-1].copy()
        if first is None:
            return
        rows = {"pid": [pid] * len(cols), "k": list(range(len(cols))), "sdiff": acc[:, 0],
                "ssq": acc[:, 1], "first": first, "last": last}
        yield pd.DataFrame(rows)

    stats = rp.mapInPandas(part_stats, "pid int, k int, sdiff double, ssq double, first double, last double")
    rows = sorted(stats.collect(), key=lambda r: (r["k"], r["pid"]))
    out = {}
    for k, c in enumerate(cols):
        mine = [r for r in rows if r["k"] == k]
        num = sum(r["sdiff"] for r in mine)
        den = sum(r["ssq"] for r in mine)
        for a, b in zip(mine, mine[1:]):
            num += (b["first"] - a["last"]) ** 2
        out[c] = num / den if den > 0 else None
    return out


def gain_test(test: DataFrame, fits: Mapping[str, OlsFit], pairs: Sequence[tuple[str, str]], cluster: Sequence[str],
              y: str = "arr_delay") -> DataFrame:
    """Per (model, baseline) the mean drop in squared error, with an interval that allows for shared disturbances.

    Rows that agree in the ``cluster`` columns may share disturbances.  Only each cluster's count and sums
    are kept; with fewer than two clusters there is no interval.
    """
    scored = predict(test, fits)
    lost = {name: F.pow(F.col(y) - F.col(f"pred_{name}"), 2) for name in fits}
    gains = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(b).alias("baseline"), (lost[b] - lost[m]).alias("gain")) for m, b in pairs])
    clusters = (scored.select(*cluster, F.inline(gains)).groupBy("model", "baseline", *cluster)
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("gain").alias("gain"))).cache()
    totals = clusters.groupBy("model", "baseline").agg(F.sum("rows").alias("n"), (F.sum("gain") / F.sum("rows")).alias("mean_gain"))
    every = test.sparkSession.createDataFrame(list(pairs), "model string, baseline string")
    spread = (clusters.join(F.broadcast(totals), ["model", "baseline"])          # one row for each pair of models
              .groupBy("model").agg(F.count(F.lit(1)).alias("d"), F.sum(F.pow(F.col("gain") - F.col("rows") * F.col("mean_gain"), 2)).alias("squares")))
    error = F.when(F.col("d") > 1, F.sqrt(F.col("d") / (F.col("d") - 1) * F.col("squares")) / F.col("n"))
    return (every.join(totals, ["model", "baseline"], "left").join(spread, "model", "left")
            .select("model", "baseline", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_gain", error.alias("std_error"))
            .withColumns({"ci_low": F.col("mean_gain") - Z_95 * F.col("std_error"), "ci_high": F.col("mean_gain") + Z_95 * F.col("std_error")})
            .withColumn("better", F.coalesce(F.col("ci_low") > 0, F.lit(False))))
