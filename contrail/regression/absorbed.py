"""Least squares with one category of very many levels, whose effects never reach the driver.

Given the other coefficients, a level's best effect is its mean residual (shrunk by a penalty).  Putting
that into the normal equations removes the levels from them: what is left has the size of the other terms
and needs only each level's sums.  So one grouped pass over the rows gives the exact solution.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.regression.design import Design
from contrail.regression.linalg import pack_upper, scale_matrix, solve_min_norm, unpack_upper
from contrail.regression.ols import Profile, gram_parts
from contrail.session import materialize, ship_library
from contrail.sources.sinks import rebalanced


@dataclass
class AbsorbedFit:
    """The other terms' coefficients, and the levels' effects as a table."""

    estimates: dict[str, float]
    n: int
    effects: DataFrame          # level, n, effect


def level_sums(data: DataFrame, design: Design, target: str, prof: Profile, level: str) -> DataFrame:
    """Per non-null level its rows (``n``) and sums of each scaled term and of the centred outcome.

    A row is much smaller than its terms, so the rows are brought together by level before terms are made.
    """
    ship_library(data.sparkSession)
    mean, scale, ybar = prof.mean, prof.scale, prof.ybar
    names = [f"s{i}" for i in range(len(design.terms) + 1)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            z = np.column_stack([(design.matrix(batch) - mean) / scale, batch[target].to_numpy(np.float64) - ybar])
            sums = pd.DataFrame(z, columns=names).assign(n=1).groupby(batch["level"].to_numpy(), sort=False).sum()
            yield sums.rename_axis("level").reset_index()

    rows = data.select(target, *design.sources, F.col(level).cast("string").alias("level")).where("level is not null")
    together = rebalanced(rows, ["level"]).sortWithinPartitions("level")      # a very frequent level may have several tasks
    parts = together.mapInPandas(add_up, "level string, " + ", ".join(f"{s} double" for s in names) + ", n long")
    return parts.groupBy("level").agg(F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in names])


def fit_absorbed(data: DataFrame, design: Design, target: str, level: str, prof: Profile, penalty: float = 0.0,
                 penalised: Sequence[str] = ()) -> AbsorbedFit:
    """Fit ``design`` and one effect per value of ``level``, minimising squared errors over all rows.

    ``penalty`` times the squared effects of the levels, and of the dummy terms of the ``penalised``
    columns, is added to what is minimised.  Rows with a null level have no such effect but take part.
    ``prof`` holds the means and scales of the design's terms over the same rows.
    """
    width = len(design.terms)
    sums = materialize(level_sums(data, design, target, prof, level), "level-sums")

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            own = batch.drop(columns=["level", "n"]).to_numpy(np.float64)
            total += own.T @ (own / (batch["n"].to_numpy(np.float64) + penalty)[:, None])
        values = pack_upper(total)
        yield pd.DataFrame({"i": np.arange(len(values), dtype=np.int32), "v": values})

    explained = sums.mapInPandas(multiply, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")
    gram = gram_parts(data, design, target, prof)[""]
    left = gram - unpack_upper(explained["v"].to_numpy(), width + 1) if len(explained) else gram
    scaling = scale_matrix(prof.mean, prof.scale, 0)
    # A penalty on a dummy's own coefficient, in scaled coordinates.
    for i, term in enumerate(design.terms):
        if term.source in penalised:
            left[i, i] += penalty / prof.scale[i] ** 2
    solution = solve_min_norm(left[:-1, :-1], left[:-1, -1], scaling)

    def effect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch[[f"s{i}" for i in range(width + 1)]].to_numpy(np.float64)
            left_over = own[:, -1] - own[:, :-1] @ solution.gamma
            yield batch[["level", "n"]].assign(effect=left_over / (batch["n"] + penalty))

    effects = sums.mapInPandas(effect, "level string, n long, effect double")
    return AbsorbedFit(dict(zip(design.names, solution.beta.tolist())), prof.n, effects)
