"""Model jobs beyond the three nested fits: per-airport models, a rolling monthly
backtest, and a fixed-effects model that absorbs hundreds of destination levels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, FE_MODEL, WX_MODEL
from contrail.plans.context import study_for
from contrail.regression.absorbed import fit_absorbed
from contrail.regression.design import Design, Term, build_design, category_counts, sorted_levels
from contrail.regression.linalg import scale_matrix, solve_min_norm
from contrail.regression.ols import fit_grouped, gram_parts, profile

CFG = DEFAULT_CONFIG
Y = CFG.target


def per_origin_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather model fitted separately on each departure airport's training rows."""
    st = study_for(spark, data_dir)
    fits = fit_grouped(st.train, WX_MODEL, "origin")
    rows = []
    for g, f in sorted(fits.items()):
        se = f.std_error
        for k, t in enumerate(f.design.terms):
            rows.append((g, t.name, float(f.beta[k]), None if se is None else float(se[k]), f.n))
    return spark.createDataFrame(rows, "origin string, term string, estimate double, std_error double, n bigint")


def _levels_by_month(df: DataFrame, cols) -> dict[int, dict[str, dict]]:
    """Rows per level of each categorical column in each month (one small aggregation)."""
    parts = None
    for c in cols:
        p = (df.groupBy("month", F.col(c).cast("string").alias("level")).agg(F.count(F.lit(1)).alias("n"))
             .select("month", F.lit(c).alias("col"), "level", "n"))
        parts = p if parts is None else parts.unionByName(p)
    out: dict[int, dict[str, dict]] = {}
    types = dict(df.dtypes)
    for r in parts.collect():
        v = r["level"]
        if v is None:
            continue
        v = int(v) if types[r["col"]] == "int" else v
        out.setdefault(r["month"], {c: {} for c in cols})[r["col"]][v] = r["n"]
    return out


def rolling_month_backtest(spark: SparkSession, data_dir: str, first: int = 4, last: int = 12) -> DataFrame:
    """For each test month k, fit base, wx and fe on months 1..k-1 and score month k.

    Gram matrices are additive over rows, so one pass builds a Gram matrix per
    month over a design with a dummy for every level seen; each fold sums its
    training months and takes the sub-block of its own design (levels and
    baselines from its training months).  A second pass scores every fold at
    once: each fold's coefficients, laid out on the complete design, form one
    row per test month (slopes as columns, dummy effects as one level map per
    categorical), broadcast-joined to the rows on ``month``, so the prediction
    is one fixed-size expression per model.
    """
    st = study_for(spark, data_dir)
    specs = list(CFG.models)
    cats = []
    for s in specs:
        cats += [c for c in s.categorical if c not in cats]
    mt = st.model_table
    present = _levels_by_month(mt, cats)
    all_levels = {c: sorted({v for m in present.values() for v in m[c]},
                            key=lambda v: v.encode() if isinstance(v, str) else v) for c in cats}
    full = [Term("Intercept", "intercept")]
    numerics = []
    for s in specs:
        numerics += [c for c in s.numeric if c not in numerics]
    full += [Term(c, "numeric", c) for c in numerics]
    full += [Term(f"{c}[{v}]", "dummy", c, v) for c in cats for v in all_levels[c]]
    design = Design(tuple(full))
    data = mt.select(Y, "month", *design.sources).dropna()
    totals = {c: {} for c in cats}
    for per_month in present.values():
        for c in cats:
            for v, n in per_month[c].items():
                totals[c][v] = totals[c].get(v, 0) + n
    prof = profile(data, design, Y, totals)
    grams = gram_parts(data, design, Y, prof, group_col="month")
    p = len(design.terms)
    names = design.names
    # Each fold's coefficients, laid out on the complete design (0 for terms the fold lacks).
    coef: dict[int, dict[str, np.ndarray]] = {}
    meta = {}
    for k in range(first, last + 1):
        months = [m for m in range(1, k) if str(m) in grams]
        lv = {c: sorted({v for m in range(1, k) if m in present for v in present[m][c]},
                        key=lambda v: v.encode() if isinstance(v, str) else v) for c in cats}
        unseen = any(v not in set(lv[c]) for c in ("carrier", "origin") if c in cats
                     for v in present.get(k, {}).get(c, set()))
        n_train = int(round(sum(grams[str(m)][0, 0] for m in months))) if months else 0
        meta[k] = (n_train, unseen)
        if not months or unseen:
            continue
        a = sum(grams[str(m)] for m in months)
        coef[k] = {}
        for s in specs:
            d = build_design(s, lv)
            idx = [names.index(n) for n in d.names]
            aug = idx + [p]
            sub = a[np.ix_(aug, aug)]
            m = scale_matrix(prof.mean[idx], prof.scale[idx], 0)
            sol = solve_min_norm(sub[:-1, :-1], sub[:-1, -1], m)
            e0 = np.zeros(len(idx))
            e0[0] = 1.0
            beta = sol.beta + prof.ybar * (sol.r @ np.linalg.inv(m) @ e0)
            full_beta = np.zeros(p)
            full_beta[idx] = beta
            coef[k][s.name] = full_beta
    # One row of coefficients per scored month (at most twelve rows): a bounded broadcast.
    # Intercept and numeric slopes are columns; each categorical's dummy effects are one
    # level -> coefficient map, so a prediction is a few lookups instead of a comparison per level.
    dense = [(j, t) for j, t in enumerate(design.terms) if t.kind != "dummy"]
    fields = ["month int"]
    for s in specs:
        fields += [f"b_{s.name}_{j} double" for j, _ in dense]
        fields += [f"m_{s.name}_{c} map<string, double>" for c in cats]
    rows = []
    for k in sorted(coef):
        row = [k]
        for s in specs:
            b = coef[k][s.name]
            row += [float(b[j]) for j, _ in dense]
            row += [{str(t.level): float(b[j]) for j, t in enumerate(design.terms)
                     if t.kind == "dummy" and t.source == c} for c in cats]
        rows.append(tuple(row))
    table = spark.createDataFrame(rows, ", ".join(fields))
    scored_rows = mt.filter(F.col("month").between(first, last)).join(F.broadcast(table), on="month", how="left")
    errors = {}
    for s in specs:
        pred = None
        for j, t in dense:
            term = F.col(f"b_{s.name}_{j}") * t.column()
            pred = term if pred is None else pred + term
        for c in cats:
            effect = F.try_element_at(F.col(f"m_{s.name}_{c}"), F.col(c).cast("string"))
            pred = pred + F.coalesce(effect, F.lit(0.0))
        errors[f"__err_{s.name}"] = F.col(Y) - pred
    scored_rows = scored_rows.withColumns(errors)
    aggs = [F.count(F.lit(1)).alias("n_test")]
    for s in specs:
        err = F.col(f"__err_{s.name}")
        aggs += [F.sqrt(F.avg(err * err)).alias(f"{s.name}__rmse"), F.avg(F.abs(err)).alias(f"{s.name}__mae")]
    scored = {r["month"]: r for r in scored_rows.groupBy("month").agg(*aggs).collect()}
    rows = []
    for s in specs:
        for k in range(first, last + 1):
            r = scored.get(k)
            n_train, unseen = meta[k]
            ok = r is not None and k in coef
            rows.append((s.name, k, n_train, int(r["n_test"]) if r else 0,
                         r[f"{s.name}__rmse"] if ok else None, r[f"{s.name}__mae"] if ok else None))
    return spark.createDataFrame(rows, "model string, test_month int, n_train bigint, n_test bigint, "
                                       "rmse double, mae double")


DEST_REPORTED = ("dep_hour", "is_peak", "is_redeye", "is_holiday", "month", "temp", "dewp", "humid",
                 "wind_speed", "wind_gust", "precip", "pressure", "visib", "is_precip", "low_vis",
                 "high_wind")


def fe_model_with_dest_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-effects model plus an effect for every destination; identified slopes only."""
    train = study_for(spark, data_dir).train.dropna(subset=[Y, *FE_MODEL.numeric, *FE_MODEL.categorical])
    counts = category_counts(train, FE_MODEL.categorical)
    design = build_design(FE_MODEL, sorted_levels(counts))
    fit = fit_absorbed(train, design, Y, "dest", profile(train, design, Y, counts))
    return spark.createDataFrame([(t, fit.estimates[t], fit.n) for t in DEST_REPORTED], "term string, estimate double, n bigint")
