"""Design matrices described as terms, evaluated either as Spark columns or inside tasks.

A design is a list of terms: the intercept, numeric columns and 0/1 dummies
for categorical levels.  Levels come from the training rows; the first level in
ascending byte order is the baseline and gets no column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import ModelSpec

# Levels that a column has whatever the training rows hold; the others come from the rows.
FIXED_LEVELS = {"dow": range(7)}


@dataclass(frozen=True)
class Term:
    name: str
    kind: str                  # "intercept", "numeric" or "dummy"
    source: str | None = None
    level: object = None       # the level value as stored (dummy terms)
    baseline: object = None    # the dropped first level of the source (dummy terms)

    @property
    def level_text(self) -> str | None:
        return None if self.level is None else str(self.level)

    def column(self) -> Column:
        """The term as a double-valued Spark column."""
        if self.kind == "intercept":
            return F.lit(1.0)
        if self.kind == "numeric":
            return F.col(self.source).cast("double")
        return F.when(F.col(self.source) == F.lit(self.level), 1.0).otherwise(0.0)

    def values(self, pdf) -> np.ndarray:
        """The term as a float64 vector over a pandas batch (inside a task)."""
        n = len(pdf)
        if self.kind == "intercept":
            return np.ones(n)
        if self.kind == "numeric":
            return pdf[self.source].to_numpy(dtype=np.float64)
        return (pdf[self.source] == self.level).to_numpy(dtype=np.float64)


@dataclass(frozen=True)
class Design:
    terms: tuple[Term, ...]

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.terms]

    @property
    def sources(self) -> list[str]:
        out = []
        for t in self.terms:
            if t.source and t.source not in out:
                out.append(t.source)
        return out

    def index(self, names: Sequence[str]) -> list[int]:
        pos = {n: i for i, n in enumerate(self.names)}
        return [pos[n] for n in names]

    def matrix(self, pdf) -> np.ndarray:
        out = np.zeros((len(pdf), len(self.terms)))
        dummies: dict[str, dict] = {}
        for i, t in enumerate(self.terms):
            if t.kind == "dummy":
                dummies.setdefault(t.source, {})[t.level] = i
            else:
                out[:, i] = t.values(pdf)
        for source, at in dummies.items():      # one look-up per row, however many levels there are
            found = pd.Index(list(at)).get_indexer(pdf[source])
            rows = np.flatnonzero(found >= 0)
            out[rows, np.fromiter(at.values(), np.int64)[found[rows]]] = 1.0
        return out


def _sort_key(v):
    return v.encode("utf-8") if isinstance(v, str) else v


def category_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """Rows per non-null level of each categorical column, from one scan grouped by all of them.

    A dense design has a column for each level, so all levels come to the driver.
    """
    cols = list(cols)
    if not cols:
        return {}
    together = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("level")) for c in cols]))
    rows = (together.select(pairs.alias("p"), "n").where("p.level is not null")
            .groupBy("p.col", "p.level").agg(F.sum("n").alias("n")).collect())
    types = dict(df.dtypes)
    out: dict[str, dict] = {c: {v: 0 for v in FIXED_LEVELS.get(c, ())} for c in cols}
    for r in rows:
        v = r["level"]
        out[r["col"]][int(v) if types[r["col"]] in ("int", "bigint", "smallint", "tinyint") else v] = r["n"]
    return out


def sorted_levels(counts: dict[str, dict]) -> dict[str, list]:
    """Levels in ascending byte order; the first is the baseline."""
    return {c: sorted(lv, key=_sort_key) for c, lv in counts.items()}


def build_design(spec: ModelSpec, levels: dict[str, list]) -> Design:
    """Intercept, numeric terms in order, then dummies per categorical column (baseline dropped)."""
    terms = [Term("Intercept", "intercept")]
    terms += [Term(c, "numeric", c) for c in spec.numeric]
    for c in spec.categorical:
        lv = levels[c]
        for v in lv[1:]:
            terms.append(Term(f"{c}[{v}]", "dummy", c, v, lv[0]))
    return Design(tuple(terms))


def union_design(designs: Sequence[Design]) -> Design:
    """All distinct terms of several designs, first appearance first."""
    seen, terms = set(), []
    for d in designs:
        for t in d.terms:
            if t.name not in seen:
                seen.add(t.name)
                terms.append(t)
    return Design(tuple(terms))


def linear_predictor(design: Design, beta: np.ndarray, strict_levels: dict[str, list] | None = None) -> Column:
    """sum(beta_j * x_j) as a Spark expression with literal coefficients.

    A categorical column's dummies are one CASE that picks the coefficient of
    the row's level, so the expression stays short however many levels there are.
    With ``strict_levels``, a row whose categorical value is not among the
    training levels raises an error instead of silently scoring as baseline.
    """
    expr = None
    for (kind, source), terms in groupby(zip(design.terms, beta), key=lambda tb: (tb[0].kind, tb[0].source)):
        if kind == "dummy":
            effect = F
            for t, b in terms:
                effect = effect.when(F.col(source) == F.lit(t.level), F.lit(float(b)))
            parts = [effect.otherwise(0.0)]
        else:
            parts = [F.lit(float(b)) * t.column() for t, b in terms]
        for part in parts:
            expr = part if expr is None else expr + part
    expr = expr if expr is not None else F.lit(0.0)
    if strict_levels:
        for c, lv in strict_levels.items():
            known = F.col(c).isin([F.lit(v) for v in lv])
            expr = F.when(known, expr).otherwise(
                F.raise_error(F.concat(F.lit(f"level of {c} unseen in training: "),
                                       F.col(c).cast("string"))).cast("double"))
    return expr


def known_levels(levels: dict[str, list]) -> Column:
    """Whether a row's value of each column is among the column's levels."""
    known = F.lit(True)
    for c, values in levels.items():
        known = known & F.coalesce(F.col(c).isin(list(values)), F.lit(False))
    return known
