"""Inference tables of fitted models: coefficients, covariance, fit statistics and tests.

Everything here is built from p x p summaries already on the driver, so the
results are small DataFrames with one row per model, term or term pair.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from contrail.regression.linalg import f_sf, kurtosis_z, pinv_rank, skew_z, two_sided_normal_p
from contrail.regression.ols import OlsFit

Z_95 = 1.959964  # two-sided 95% normal critical value


def _f(x) -> float | None:
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) else x


# A weekend flight is a Saturday or a Sunday flight: only sums of these three effects are determined.
WEEKEND_TERMS = {"is_weekend", "dow[5]", "dow[6]"}


def coefficient_rows(fit: OlsFit, level_z: float = Z_95) -> list[tuple]:
    se = fit.std_error
    shared = WEEKEND_TERMS if WEEKEND_TERMS <= set(fit.design.names) else ()
    rows = []
    for k, t in enumerate(fit.design.terms):
        b = float(fit.beta[k])
        if se is None:
            s = z = p = lo = hi = None
        else:
            s = float(se[k])
            z = b / s if s > 0 else None
            p = two_sided_normal_p(z) if z is not None else None
            lo, hi = b - level_z * s, b + level_z * s
        rows.append((fit.name, t.name, b, s, z, p, lo, hi, t.name not in shared))
    return rows


COEF_SCHEMA = ("model string, term string, estimate double, std_error double, z double, "
               "p_value double, ci_low double, ci_high double, identified boolean")


def coefficient_table(spark: SparkSession, fits: Mapping[str, OlsFit]) -> DataFrame:
    """Per model and term: estimate, HC3 std error, z, two-sided normal p, 95% interval."""
    rows = [r for f in fits.values() for r in coefficient_rows(f)]
    return spark.createDataFrame(rows, COEF_SCHEMA)


def covariance_table(spark: SparkSession, fits: Mapping[str, OlsFit]) -> DataFrame:
    """The full HC3 covariance matrix per model, one row per ordered pair of terms."""
    rows = []
    for f in fits.values():
        names = f.design.names
        for i, a in enumerate(names):
            for j, b in enumerate(names):
                rows.append((f.name, a, b, None if f.cov is None else float(f.cov[i, j])))
    return spark.createDataFrame(rows, "model string, term_i string, term_j string, cov double")


def fit_statistics(spark: SparkSession, fits: Mapping[str, OlsFit]) -> DataFrame:
    rows = [(f.name, f.n, f.rank, f.rank - 1, f.n - f.rank, _f(f.r2), _f(f.adj_r2), _f(f.log_lik),
             _f(f.aic), _f(f.bic), _f(f.cond)) for f in fits.values()]
    return spark.createDataFrame(rows, "model string, n bigint, rank int, df_model int, df_resid bigint, "
                                       "r2 double, adj_r2 double, log_lik double, aic double, "
                                       "bic double, cond_number double")


def wald_rows(fit: OlsFit) -> tuple:
    """Robust F test that every coefficient but the intercept is zero."""
    if fit.cov is None:
        return (fit.name, None, None, fit.n - fit.rank, None)
    keep = [k for k, t in enumerate(fit.design.terms) if t.kind != "intercept"]
    b = fit.beta[keep]
    w = fit.cov[np.ix_(keep, keep)]
    w_pinv, q = pinv_rank(w)
    if q == 0:
        return (fit.name, None, 0, fit.n - fit.rank, None)
    f = float(b @ w_pinv @ b) / q
    return (fit.name, f, int(q), int(fit.n - fit.rank), float(f_sf(f, q, fit.n - fit.rank)))


def wald_table(spark: SparkSession, fits: Mapping[str, OlsFit]) -> DataFrame:
    return spark.createDataFrame([wald_rows(f) for f in fits.values()],
                                 "model string, f_stat double, df_num int, df_den bigint, p_value double")


def normality_rows(fit: OlsFit) -> tuple:
    m, n = fit.moments, fit.n
    if not m or m["m2"] <= 0:
        return (fit.name, n, None, None, None, None, None, None)
    skew = float(m["m3"] / m["m2"] ** 1.5)
    kurt = float(m["m4"] / m["m2"] ** 2)
    jb = float(n * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0) / 6.0)
    omni = skew_z(skew, n) ** 2 + kurtosis_z(kurt, n) ** 2 if n >= 8 else None
    return (fit.name, n, skew, kurt, jb, math.exp(-jb / 2.0), _f(omni),
            math.exp(-omni / 2.0) if omni is not None else None)


def normality_table(spark: SparkSession, fits: Mapping[str, OlsFit]) -> DataFrame:
    return spark.createDataFrame([normality_rows(f) for f in fits.values()],
                                 "model string, n bigint, skew double, kurtosis double, "
                                 "jarque_bera double, jb_p double, omnibus double, omnibus_p double")


def key_effects(spark: SparkSession, fit: OlsFit, terms: Sequence[str], level_z: float = Z_95) -> DataFrame:
    """Estimate and interval of chosen terms; an absent term gives zeros; significant if lo * hi > 0."""
    names = fit.design.names
    se = fit.std_error
    rows = []
    for t in terms:
        if t in names:
            k = names.index(t)
            b = float(fit.beta[k])
            s = None if se is None else float(se[k])
            lo, hi = (None, None) if s is None else (b - level_z * s, b + level_z * s)
        else:
            b, lo, hi = 0.0, 0.0, 0.0
        sig = bool(lo is not None and hi is not None and lo * hi > 0)
        rows.append((t, b, lo, hi, sig))
    return spark.createDataFrame(rows, "term string, estimate double, ci_low double, ci_high double, "
                                       "significant boolean")


def level_effects(spark: SparkSession, fit: OlsFit, source: str, level_z: float = Z_95) -> DataFrame:
    """Every training level of a categorical term with its effect against the baseline (0 for it),
    and a rank (1 = largest effect; ties share a rank, the next rank skips)."""
    se = fit.std_error
    levels = fit.levels[source]
    rows = []
    for lv in levels:
        name = f"{source}[{lv}]"
        if name in fit.design.names:
            k = fit.design.names.index(name)
            b = float(fit.beta[k])
            s = None if se is None else float(se[k])
            lo, hi = (None, None) if s is None else (b - level_z * s, b + level_z * s)
        else:
            b, lo, hi = 0.0, 0.0, 0.0
        rows.append((str(lv), b, lo, hi))
    ranked = []
    for lv, b, lo, hi in rows:
        rank = 1 + sum(1 for _, b2, _, _ in rows if b2 > b)
        ranked.append((lv, b, lo, hi, rank))
    return spark.createDataFrame(ranked, f"{source} string, estimate double, ci_low double, "
                                         "ci_high double, effect_rank int")


def design_terms(spark: SparkSession, fits: Mapping[str, OlsFit]) -> DataFrame:
    rows = []
    for f in fits.values():
        for k, t in enumerate(f.design.terms):
            rows.append((f.name, k, t.name, t.kind, t.source, t.level_text,
                         None if t.baseline is None else str(t.baseline)))
    return spark.createDataFrame(rows, "model string, position int, term string, kind string, "
                                       "source string, level string, baseline string")
