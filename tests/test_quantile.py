"""Quantile regression against known quantiles and a lower bound of the loss that any estimates can reach."""

import numpy as np
import pytest

from contrail.config import ModelSpec
from contrail.plans import causes
from contrail.plans.context import study_for
from contrail.regression.design import build_design
from contrail.regression.ols import profile
from contrail.regression.quantile import fit_quantiles


def losses(e, q):
    return np.maximum(q * e, (q - 1) * e)


def smallest_loss(x, y, e, q):
    """A lower bound of the mean loss from weights a with q - 1 <= a <= q and x'a = 0: it is the mean of a * y.

    Rows away from the fit have the weight of their side; those near it balance the sums.
    """
    x, best = x / np.where(x.std(0) > 0, x.std(0), 1), -np.inf
    for near in (0.1, 0.15, 0.2, 0.3, 0.5, 1.0):
        free = np.abs(e) < near
        a = np.where(free, q - 0.5, np.where(e > 0, q, q - 1))
        inverse = np.linalg.pinv(x[free].T, rcond=1e-10)
        for _ in range(3000):
            a[free] = np.clip(a[free] - inverse @ (x.T @ a), q - 1, q)
        a[free] -= inverse @ (x.T @ a)
        if np.abs(x.T @ a).max() < 1e-8:
            best = max(best, min(1, 1 / max((a / q).max(), (a / (q - 1)).max())) * (a @ y) / len(y))
    return best


def test_no_estimates_have_a_smaller_loss(spark, sf_tiny):
    study = study_for(spark, sf_tiny)
    design, train = study.fits["fe"].design, study.train.toPandas()
    x, y = design.matrix(train), train["arr_delay"].to_numpy()
    got = causes.quantile_delay_effects(spark, sf_tiny).toPandas()
    assert len(got) == 2 * len(design.names)
    for q, part in got.groupby("quantile"):
        e = y - x @ part.set_index("term").loc[design.names, "estimate"].to_numpy()
        assert np.allclose(part["mean_loss"], losses(e, q).mean(), rtol=1e-9)
        assert losses(e, q).mean() <= 1.0001 * smallest_loss(x, y, e, q)


def test_groups_get_their_own_quantiles(spark):
    rows = [(g, float(v + 100 * (g == "b"))) for g in "ab" for v in range(101)]
    data = spark.createDataFrame(rows, "g string, y double").repartition(3)
    design = build_design(ModelSpec("m", "y", (), ("g",)), {"g": ["a", "b"]})
    found = fit_quantiles(data, design, "y", profile(data, design, "y"), (0.5, 0.9))
    for q, (beta, loss) in found.items():
        assert np.allclose(beta, [100 * q, 100], atol=0.6)
        assert loss <= 1.0001 * losses(np.arange(101) - 100 * q, q).mean()


def test_equal_outcomes_and_no_rows(spark):
    data = spark.createDataFrame([(float(i), 5.0) for i in range(20)], "x double, y double")
    design = build_design(ModelSpec("m", "y", ("x",)), {})
    beta, loss = fit_quantiles(data, design, "y", profile(data, design, "y"), (0.9,))[0.9]
    assert np.allclose(beta, [5, 0], atol=1e-3) and loss < 1e-3
    with pytest.raises(ValueError):
        fit_quantiles(data.limit(0), design, "y", profile(data.limit(0), design, "y"), (0.5,))


def test_few_readings_of_the_rows_are_enough(spark):
    """Delays made up for the test: most are small, some very late, and they rise with x and by group."""
    data = spark.range(0, 60000, 1, 4).selectExpr(
        "cast(id % 97 as double) as x", "cast(id % 7 as string) as g",
        "0.2 * (id % 97) + 3 * (id % 7) - 20 * ln((pmod(xxhash64(id), 1000000) + 1) / 1000001) as y")
    design = build_design(ModelSpec("m", "y", ("x",), ("g",)), {"g": [str(g) for g in range(7)]})
    found = fit_quantiles(data, design, "y", profile(data, design, "y"), (0.5, 0.9), most_steps=12)
    for q, (beta, _) in found.items():
        assert np.allclose(beta, [-20 * np.log(1 - q), 0.2, *(3 * g for g in range(1, 7))], atol=2.5)


def test_a_fit_keeps_the_scales_that_it_was_made_with(spark, sf_tiny):
    study = study_for(spark, sf_tiny)
    fit = study.fits["fe"]
    kept, read = fit.profile, profile(study.train, fit.design, "arr_delay")
    assert kept.n == read.n and np.isclose(kept.ybar, read.ybar)
    assert np.allclose(kept.mean, read.mean) and np.allclose(kept.scale, read.scale)
