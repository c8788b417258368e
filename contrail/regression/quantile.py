"""Quantile regression over all rows, by Newton steps on ever less smoothed losses.

A row's loss bends sharply where its error is zero.  Replaced by a smooth curve, it can be minimised from
sums that tasks add up: one gradient and one matrix of second derivatives for each quantile.  The curve is then
narrowed until its minimum is as good as that of the true loss.

Reading the rows costs more than the sums.  They are therefore written once as packed blocks, and each reading tries
several steps at once and narrows the curve while it moves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from contrail.regression.design import Design
from contrail.regression.linalg import pack_upper, tri_size, unpack_upper
from contrail.regression.ols import Profile
from contrail.session import materialize, ship_library

TOLERANCE = 2e-5       # of the mean loss: how far above the smallest possible one it may stay, smoothing and steps each
LEAST_DAMPING = 1e-6   # of steps, added to the second derivatives of scaled terms
MORE_DAMPING = 1e3     # times as much for the shorter step that is tried as well
ENOUGH_ROWS = 30       # within the bend, for each term: with fewer, second derivatives are rough and the bend narrows slowly


@dataclass
class _Sums:
    """Means over all rows at one point: smoothed loss, true loss, its lower bound, and derivatives."""

    smooth: float
    loss: float
    bound: float
    slope: np.ndarray
    curve: np.ndarray


@dataclass
class _Search:
    rows: int
    point: np.ndarray
    width: float                 # of the smooth bend, in units of the outcome
    damping: float = LEAST_DAMPING
    at: _Sums | None = None
    trials: list[np.ndarray] = field(init=False)      # a full step, a shorter one, and the old point if its sums are due
    done: bool = False

    def __post_init__(self) -> None:
        self.trials = [self.point]

    def take(self, found: list[_Sums]) -> None:
        """Go to the best of the trial points, and choose the next ones."""
        if self.at is not None and len(found) < 3:
            self.trials, found = [*self.trials, self.point], [*found, self.at]
        best = min(range(len(found)), key=lambda i: found[i].smooth)
        if self.at is not None:
            self.damping *= (0.1, MORE_DAMPING ** 0.5, 10 * MORE_DAMPING)[best]
            self.damping = max(self.damping, LEAST_DAMPING)
        self.point, self.at = self.trials[best], found[best]
        slope, curve = self.at.slope, self.at.curve
        moves = [np.linalg.solve(curve + damping * np.eye(len(slope)), slope)
                 for damping in (self.damping, MORE_DAMPING * self.damping)]
        gain, smoothing, enough = slope @ moves[0], self.at.loss - self.at.bound, TOLERANCE * self.at.loss + 1e-9
        self.done = gain < enough / 4 and smoothing <= enough
        self.trials = [self.point - move for move in moves]
        # The intercept's second derivative is the share of rows near the bend for each unit of its width.
        many = self.rows * curve[0, 0] * self.width > ENOUGH_ROWS * len(slope)
        if smoothing > enough and gain < smoothing / (1 if many else 5):
            # What smoothing adds falls with the square of the width.
            self.width *= max(1 / (10 if many else 2), min(0.8 * (enough / smoothing) ** 0.5, 2 / 3))
            self.trials.append(self.point)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one binary value, which later readings take over whole, not value by value."""
    for batch in batches:
        block = pa.BufferOutputStream()
        with pa.ipc.new_stream(block, batch.schema) as stream:
            stream.write_batch(batch)
        yield pa.record_batch({"block": [block.getvalue().to_pybytes()]})


def fit_quantiles(data: DataFrame, design: Design, target: str, prof: Profile, quantiles: Sequence[float],
                  most_steps: int = 200) -> dict[float, tuple[np.ndarray, float]]:
    """For each quantile, coefficients that minimise the mean loss over all rows, and that loss.

    With e the outcome less its prediction, a row's loss is quantile * e if e >= 0, else (quantile - 1) * e.
    Each step reads the rows once for all quantiles.  Terms that others determine are allowed; they share
    their effect.  If the loss isn't within its tolerance after ``most_steps``, the fit fails.
    """
    if not prof.n:
        raise ValueError("no rows to fit")
    ship_library(data.sparkSession)
    p, mean, scale = len(design.terms), prof.mean, prof.scale
    blocks = materialize(data.select(target, *design.sources).mapInArrow(_pack, "block binary"), "packed-rows")

    def sums(trials: list[tuple[float, np.ndarray, float]]) -> list[_Sums]:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = np.zeros((len(trials), tri_size(p) + p + 3))
            for batch in (pa.ipc.open_stream(block).read_pandas() for some in batches for block in some["block"]):
                z, y = design.matrix(batch), batch[target].to_numpy(np.float64)
                z -= mean
                z /= scale
                for total, (q, point, width) in zip(totals, trials):
                    e = y - z @ point
                    below = 1 / (1 + np.exp(np.clip(e / width, -700, 700)))       # smooth form of e < 0
                    bend = below * (1 - below) / width
                    near = np.flatnonzero(bend * width > 1e-17)                   # elsewhere the loss is straight
                    curve = (z[near] * bend[near, None]).T @ z[near]
                    losses = [(q * e + width * np.logaddexp(0, -e / width)).sum(), np.maximum(q * e, (q - 1) * e).sum(), ((q - below) * e).sum()]
                    total += np.concatenate([pack_upper(curve), z.T @ (below - q), losses])
            for k, total in enumerate(totals):
                yield pd.DataFrame({"k": k, "i": np.arange(len(total), dtype=np.int32), "v": total})

        found = blocks.mapInPandas(add_up, "k int, i int, v double").groupBy("k", "i").sum("v").toPandas().sort_values(["k", "i"])
        means = found["sum(v)"].to_numpy().reshape(len(trials), -1) / prof.n
        return [_Sums(*v[-3:], v[tri_size(p):-3], unpack_upper(v[:tri_size(p)], p)) for v in means]

    # Each search begins at the outcome's own quantile, the same for all rows.
    spread, starts = data.selectExpr(f"sqrt(var_pop({target}))", f"percentile_approx({target}, array({', '.join(map(str, quantiles))}))").first()
    searches = {q: _Search(prof.n, np.eye(p)[0] * start, (spread or 1.0) / 4) for q, start in zip(quantiles, starts)}
    for _ in range(most_steps):
        waiting = {q: s for q, s in searches.items() if not s.done}
        if not waiting:
            break
        found = iter(sums([(q, point, s.width) for q, s in waiting.items() for point in s.trials]))
        for s in waiting.values():
            s.take([next(found) for _ in s.trials])
    else:
        raise RuntimeError(f"no best quantile fit within {most_steps} steps")
    out = {}
    for q, s in searches.items():
        beta = s.point / scale
        beta[0] -= (beta[1:] * mean[1:]).sum()
        out[q] = beta, float(s.at.loss)
    return out
