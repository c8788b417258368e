"""Least squares with HC3 standard errors as three distributed passes.

1. Profile: one aggregate gives the row count and each design column's mean
   and standard deviation (used to centre and scale the design).
2. Gram: every task builds [Z | y - ybar]' [Z | y - ybar] for its rows with
   NumPy (Arrow batches via ``mapInPandas``); Spark sums the packed triangles
   by position, so only (p + 1)(p + 2) / 2 numbers per group reach the driver.
3. Robust: with each model's coefficients and (Z'Z)+ shipped to the tasks
   (p x p, size-checked), every task sums z z' e^2 / (1 - h)^2 and the
   residual power sums; Spark merges them the same way.

Nested models share all three passes: the widest design's Gram contains every
narrower model's Gram as a sub-block, and the robust pass evaluates all models
on each batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import ModelSpec
from contrail.regression.design import Design, build_design, category_counts, sorted_levels, union_design
from contrail.session import ship_library
from contrail.regression.linalg import Solution, scale_matrix, solve_min_norm, tri_size, \
    unpack_upper

PART_SCHEMA = "g string, i int, v double"
LEVERAGE_ONE = 1e-12
# Largest number of p x p solutions shipped to tasks inside the function closure.
MAX_SHIPPED_DOUBLES = 8_000_000


@dataclass
class Profile:
    n: int
    ybar: float
    mean: np.ndarray
    scale: np.ndarray


def profile(data: DataFrame, design: Design, target: str, counts: dict | None = None) -> Profile:
    """Row count, outcome mean, and each term's mean and population std.

    Numeric terms take one plain aggregate; a dummy's mean and std follow
    from its level's row count (share p: mean p, std sqrt(p (1 - p))), so
    ``counts`` (from :func:`category_counts` over the same rows) saves
    aggregating a 0/1 column per level.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("ybar")]
    for k, t in enumerate(design.terms):
        if t.kind == "numeric" or (t.kind == "dummy" and counts is None):
            aggs += [F.avg(t.column()).alias(f"m{k}"), F.stddev_pop(t.column()).alias(f"s{k}")]
    row = data.agg(*aggs).collect()[0]
    n = int(row["n"])
    p = len(design.terms)
    mean, scale = np.zeros(p), np.ones(p)
    for k, t in enumerate(design.terms):
        if t.kind == "intercept":
            continue
        if t.kind == "dummy" and counts is not None:
            share = counts.get(t.source, {}).get(t.level, 0) / n if n else 0.0
            m, s = share, math.sqrt(max(share * (1.0 - share), 0.0))
        else:
            m, s = row[f"m{k}"] or 0.0, row[f"s{k}"] or 0.0
        mean[k] = m
        scale[k] = s if s > 1e-12 * max(1.0, abs(m)) else 1.0
    return Profile(n, float(row["ybar"] or 0.0), mean, scale)


def _z(pdf: pd.DataFrame, design: Design, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return (design.matrix(pdf) - mean) / scale


def _groups(pdf: pd.DataFrame, group_col: str | None):
    if group_col is None:
        yield "", pdf
    else:
        for g, sub in pdf.groupby(group_col, sort=False, dropna=False):
            yield str(g), sub


def gram_parts(data: DataFrame, design: Design, target: str, prof: Profile,
               group_col: str | None = None) -> dict[str, np.ndarray]:
    """Augmented Gram matrix [Z | y - ybar]'[Z | y - ybar] per group, merged by Spark."""
    ship_library(data.sparkSession)
    mean, scale, ybar = prof.mean, prof.scale, prof.ybar

    def partial(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            for g, sub in _groups(pdf, group_col):
                a = np.column_stack([_z(sub, design, mean, scale),
                                     sub[target].to_numpy(dtype=np.float64) - ybar])
                acc[g] = acc.get(g, 0.0) + a.T @ a
        for g, a in acc.items():
            v = a[np.triu_indices(a.shape[0])]
            yield pd.DataFrame({"g": g, "i": np.arange(len(v), dtype=np.int32), "v": v})

    cols = [target] + design.sources + ([group_col] if group_col and group_col not in design.sources else [])
    merged = (data.select(*cols).mapInPandas(partial, PART_SCHEMA)
              .groupBy("g", "i").agg(F.sum("v").alias("v")))
    p1 = len(design.terms) + 1
    out: dict[str, np.ndarray] = {}
    for r in merged.collect():
        out.setdefault(r["g"], np.zeros(tri_size(p1)))[r["i"]] = r["v"]
    return {g: unpack_upper(v, p1) for g, v in out.items()}


@dataclass
class ModelPart:
    """What the robust pass needs to know about one model."""

    key: str
    idx: list[int]
    gamma: np.ndarray
    pinv_z: np.ndarray
    group: str = ""


def robust_parts(data: DataFrame, design: Design, target: str, prof: Profile,
                 models: Sequence[ModelPart], group_col: str | None = None) -> dict[str, dict]:
    """Per model: sum of z z' e^2/(1-h)^2, leverage-one count and residual power sums."""
    ship_library(data.sparkSession)
    if len(models) > 1 and sum(len(m.idx) ** 2 + len(m.idx) for m in models) > MAX_SHIPPED_DOUBLES:
        half = len(models) // 2        # more than a task should hold at once: one pass for each half
        return {k: v for part in (models[:half], models[half:])
                for k, v in robust_parts(data, design, target, prof, part, group_col).items()}
    mean, scale, ybar = prof.mean, prof.scale, prof.ybar
    by_group: dict[str, list[ModelPart]] = {}
    for m in models:
        by_group.setdefault(m.group, []).append(m)

    def partial(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            for g, sub in _groups(pdf, group_col):
                if g not in by_group:
                    continue
                z = _z(sub, design, mean, scale)
                yc = sub[target].to_numpy(dtype=np.float64) - ybar
                for m in by_group[g]:
                    zm = z[:, m.idx]
                    e = yc - zm @ m.gamma
                    h = ((zm @ m.pinv_z) * zm).sum(axis=1)
                    one = h >= 1.0 - LEVERAGE_ONE
                    w = np.where(one, 0.0, e * e / np.where(one, 1.0, (1.0 - h)) ** 2)
                    om = (zm * w[:, None]).T @ zm
                    stats = np.array([len(e), one.sum(), e.sum(), (e ** 2).sum(), (e ** 3).sum(),
                                      (e ** 4).sum()], dtype=float)
                    v = np.concatenate([om[np.triu_indices(len(m.idx))], stats])
                    acc[m.key] = acc.get(m.key, 0.0) + v
        for k, v in acc.items():
            yield pd.DataFrame({"g": k, "i": np.arange(len(v), dtype=np.int32), "v": v})

    cols = [target] + design.sources + ([group_col] if group_col and group_col not in design.sources else [])
    merged = (data.select(*cols).mapInPandas(partial, PART_SCHEMA)
              .groupBy("g", "i").agg(F.sum("v").alias("v")))
    sizes = {m.key: tri_size(len(m.idx)) + 6 for m in models}
    raw: dict[str, np.ndarray] = {}
    for r in merged.collect():
        raw.setdefault(r["g"], np.zeros(sizes[r["g"]]))[r["i"]] = r["v"]
    out = {}
    for m in models:
        v = raw.get(m.key, np.zeros(sizes[m.key]))
        t = tri_size(len(m.idx))
        out[m.key] = {"omega": unpack_upper(v[:t], len(m.idx)), "n": int(round(v[t])),
                      "h1": int(round(v[t + 1])), "s1": v[t + 2], "s2": v[t + 3], "s3": v[t + 4],
                      "s4": v[t + 5]}
    return out


@dataclass
class OlsFit:
    """A fitted least-squares model; per-row results stay in Spark as expressions."""

    name: str
    design: Design
    levels: dict
    beta: np.ndarray
    cov: np.ndarray | None
    rank: int
    n: int
    ssr: float
    sst: float
    ybar: float
    cond: float
    identified: np.ndarray
    leverage_one: int
    moments: dict = field(default_factory=dict)
    group: str = ""
    # In centred, scaled coordinates Z = X M, for what is worked out from the fit later on:
    solution: Solution | None = None
    scaling: np.ndarray | None = None       # M
    gram: np.ndarray | None = None          # [Z | y - ybar]'[Z | y - ybar]

    @property
    def profile(self) -> Profile:
        """The row count, means and scales that the fit was made with; the first term is the intercept."""
        scale = 1.0 / np.diag(self.scaling)
        mean = -self.scaling[0] * scale
        mean[0] = 0.0
        return Profile(self.n, self.ybar, mean, scale)

    @property
    def std_error(self) -> np.ndarray | None:
        if self.cov is None:
            return None
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    @property
    def r2(self) -> float:
        return 1.0 - self.ssr / self.sst if self.sst > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        d = self.n - self.rank
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / d if d > 0 else float("nan")

    @property
    def log_lik(self) -> float:
        n = self.n
        return -(n / 2.0) * (math.log(2.0 * math.pi * self.ssr / n) + 1.0) if self.ssr > 0 else float("inf")

    @property
    def aic(self) -> float:
        return 2.0 * self.rank - 2.0 * self.log_lik

    @property
    def bic(self) -> float:
        return self.rank * math.log(self.n) - 2.0 * self.log_lik

    def coefficient(self, term: str) -> float:
        return float(self.beta[self.design.names.index(term)])


def _finish(name: str, design: Design, levels: dict, sol: Solution, m: np.ndarray, sub: np.ndarray,
            rob: dict, ybar: float, group: str = "") -> OlsFit:
    p = len(design.terms)
    n = rob["n"]
    icpt = [k for k, t in enumerate(design.terms) if t.kind == "intercept"]
    beta = sol.beta.copy()
    if icpt:
        k = icpt[0]
        # Z's intercept column is 1, so its Gram entries hold n and the sum of y - ybar.
        sst = float(sub[p, p] - sub[k, p] ** 2 / sub[k, k]) if sub[k, k] > 0 else 0.0
        # beta for y = beta for (y - ybar) plus ybar times the minimum-norm solution of X b = 1.
        e0 = np.zeros(p)
        e0[k] = 1.0
        beta = beta + ybar * (_row_space_projection(sol, m) @ e0)
    else:
        sst = float(sub[p, p])
    cov = None
    if rob["h1"] == 0:
        vz = sol.pinv_z @ rob["omega"] @ sol.pinv_z
        cov = sol.r @ vz @ sol.r.T
    s1, s2, s3, s4 = rob["s1"], rob["s2"], rob["s3"], rob["s4"]
    ssr = float(s2)
    moments = {}
    if n > 0:
        mu = s1 / n
        m2 = s2 / n - mu ** 2
        m3 = s3 / n - 3 * mu * s2 / n + 2 * mu ** 3
        m4 = s4 / n - 4 * mu * s3 / n + 6 * mu ** 2 * s2 / n - 3 * mu ** 4
        moments = {"mean": mu, "m2": m2, "m3": m3, "m4": m4}
    return OlsFit(name, design, levels, beta, cov, sol.rank, n, ssr, sst, ybar, sol.cond,
                  sol.identified, rob["h1"], moments, group, sol, m, sub)


def _row_space_projection(sol: Solution, m: np.ndarray) -> np.ndarray:
    """I - Q Q' recovered from R = (I - Q Q') M."""
    return sol.r @ np.linalg.inv(m)


def _model_frame(train: DataFrame, design: Design, target: str, extra: Sequence[str] = ()) -> DataFrame:
    cols = [target] + design.sources + [c for c in extra if c not in design.sources and c != target]
    return train.select(*cols).dropna()


def fit_nested(train: DataFrame, specs: Sequence[ModelSpec], levels: dict | None = None) -> dict[str, OlsFit]:
    """Fit several models on one shared set of rows (those complete for the widest design).

    Four jobs for all models together: level counts, profile, Gram, robust.
    """
    target = specs[0].target
    cats, numerics = [], []
    for s in specs:
        cats += [c for c in s.categorical if c not in cats]
        numerics += [c for c in s.numeric if c not in numerics]
    data = train.select(target, *dict.fromkeys(numerics + cats)).dropna()
    counts = category_counts(data, cats)
    if levels is None:
        levels = sorted_levels(counts)
    designs = {s.name: build_design(s, levels) for s in specs}
    full = union_design(list(designs.values()))
    prof = profile(data, full, target, counts)
    if not prof.n:
        raise ValueError("no complete training rows")
    gram = gram_parts(data, full, target, prof)[""]
    p = len(full.terms)
    sols, parts, subs, ms = {}, [], {}, {}
    for name, d in designs.items():
        idx = full.index(d.names)
        aug = idx + [p]
        sub = gram[np.ix_(aug, aug)]
        icpt = [k for k, t in enumerate(d.terms) if t.kind == "intercept"]
        m = scale_matrix(prof.mean[idx], prof.scale[idx], icpt[0] if icpt else None)
        sol = solve_min_norm(sub[:-1, :-1], sub[:-1, -1], m)
        sols[name], subs[name], ms[name] = sol, sub, m
        parts.append(ModelPart(name, idx, sol.gamma, sol.pinv_z))
    rob = robust_parts(data, full, target, prof, parts)
    return {name: _finish(name, designs[name], {c: levels[c] for c in specs_by(specs, name).categorical},
                          sols[name], ms[name], subs[name], rob[name], prof.ybar)
            for name in designs}


def specs_by(specs: Sequence[ModelSpec], name: str) -> ModelSpec:
    for s in specs:
        if s.name == name:
            return s
    raise KeyError(name)


def fit_grouped(train: DataFrame, spec: ModelSpec, group_col: str,
                levels: dict | None = None) -> dict[str, OlsFit]:
    """Fit one model separately within each group of ``group_col`` (the same four jobs for all groups)."""
    target = spec.target
    data = _model_frame(train, build_design(spec, {c: [] for c in spec.categorical}), target,
                        extra=list(spec.categorical) + [group_col])
    counts = category_counts(data, spec.categorical)
    if levels is None:
        levels = sorted_levels(counts)
    design = build_design(spec, levels)
    prof = profile(data, design, target, counts)
    grams = gram_parts(data, design, target, prof, group_col=group_col)
    p = len(design.terms)
    icpt = [k for k, t in enumerate(design.terms) if t.kind == "intercept"]
    m = scale_matrix(prof.mean, prof.scale, icpt[0] if icpt else None)
    sols, parts = {}, []
    for g, a in grams.items():
        sol = solve_min_norm(a[:p, :p], a[:p, p], m)
        sols[g] = sol
        parts.append(ModelPart(f"{spec.name}|{g}", list(range(p)), sol.gamma, sol.pinv_z, group=g))
    rob = robust_parts(data, design, target, prof, parts, group_col=group_col)
    # Every group's rows were centred on the overall outcome mean.
    return {g: _finish(spec.name, design, levels, sol, m, grams[g], rob[f"{spec.name}|{g}"], prof.ybar, group=g)
            for g, sol in sols.items()}
