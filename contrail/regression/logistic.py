"""Logistic regression with a small ridge penalty, fitted by Newton's method over all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.regression.design import Design
from contrail.regression.linalg import pack_upper, tri_size, unpack_upper
from contrail.regression.ols import Profile
from contrail.session import materialize, ship_library


def fit_logistic(data: DataFrame, design: Design, outcome: str, prof: Profile, penalty: float = 1.0,
                 steps: int = 50, tolerance: float = 1e-10) -> np.ndarray:
    """Coefficients that minimise the negative log-likelihood plus half of ``penalty`` times their squares.

    The first term is the intercept, which carries no penalty.  ``outcome`` is 0 or 1, with both present.
    Each step adds up one gradient and one matrix of second derivatives over all tasks; steps are halved
    while they don't lower the sum, so that the unique minimum is reached from any data.  Rows with equal terms
    and outcome are counted first and then stand for each other, which leaves all sums as they are.
    """
    ship_library(data.sparkSession)
    width, mean, scale = len(design.terms), prof.mean, prof.scale
    rows = data.select(F.col(outcome).cast("double").alias("hit"), *design.sources).groupBy("hit", *design.sources)
    rows = materialize(rows.agg(F.count(F.lit(1)).alias("n_equal")), "equal-rows")
    # Scaled coefficients are the original ones times the scale, and so are their penalties.
    ridge = np.where(np.arange(width) == 0, 0.0, penalty / scale ** 2)

    def derivatives(gamma: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(tri_size(width) + width + 1)
            for batch in batches:
                z = (design.matrix(batch) - mean) / scale
                odds, hit, n = z @ gamma, batch["hit"].to_numpy(), batch["n_equal"].to_numpy(np.float64)
                chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
                loss = n @ (np.logaddexp(0, odds) - odds * hit)
                curve = (z * (n * chance * (1 - chance))[:, None]).T @ z
                total += np.concatenate([pack_upper(curve), z.T @ (n * (chance - hit)), [loss]])
            yield pd.DataFrame({"i": np.arange(len(total), dtype=np.int32), "v": total})

        sums = rows.mapInPandas(add_up, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
        values = sums.sort_values("i")["v"].to_numpy()
        curve = unpack_upper(values[:tri_size(width)], width) + np.diag(ridge)
        return values[-1] + (ridge * gamma ** 2).sum() / 2, values[tri_size(width):-1] + ridge * gamma, curve

    gamma = np.zeros(width)
    loss, slope, curve = derivatives(gamma)
    for _ in range(steps):
        move = np.linalg.solve(curve, slope)
        if slope @ move < tolerance * max(1.0, abs(loss)):
            break
        share = 1.0
        following = derivatives(gamma - move)
        while following[0] > loss and share > 1e-6:
            share /= 2
            following = derivatives(gamma - share * move)
        gamma, (loss, slope, curve) = gamma - share * move, following
    beta = gamma / scale
    beta[0] -= (beta[1:] * mean[1:]).sum()
    return beta
