"""Shares of explained delay, clustered errors, absorbed effects and held-out risk against dense algebra."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.config import FACTORS, ModelSpec
from contrail.plans import causes, forecasts
from contrail.plans.context import study_for
from contrail.regression.absorbed import fit_absorbed, level_sums
from contrail.regression.attribution import clustered_covariance, effects_with_covariance, explained_shares
from contrail.regression.boosted import equal_inputs, fit_boosted, predict_boosted
from contrail.regression.design import build_design
from contrail.regression.logistic import fit_logistic
from contrail.regression.ols import fit_nested, profile


@pytest.fixture(scope="module")
def study(spark, data_root):
    return study_for(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def dense(study):
    """Training rows, design matrix and delays of the full model."""
    train = study.train.toPandas()
    return train, study.fits["fe"].design.matrix(train), train["arr_delay"].to_numpy()


def fitted(x, y):
    return x @ (np.linalg.pinv(x, rcond=1e-12) @ y)


def test_explained_shares_equal_separate_fits(spark, study, dense):
    _, x, y = dense
    terms = study.fits["fe"].design.terms
    r2 = lambda keep: 1 - ((y - fitted(x[:, keep], y)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.factor: r for r in causes.explained_share_by_factor(spark, study.data_dir).collect()}
    assert list(got) == list(FACTORS)
    for factor, sources in FACTORS.items():
        own = [i for i, t in enumerate(terms) if t.source in sources]
        others = [i for i in range(len(terms)) if i not in own]
        assert np.isclose(got[factor].r2_alone, r2([0, *own]), atol=1e-9)
        assert np.isclose(got[factor].r2_beyond, r2(range(len(terms))) - r2(others), atol=1e-9)


def test_shares_without_terms_or_variance(spark):
    rows = [(float(i), float(i % 3)) for i in range(9)]
    fit = fit_nested(spark.createDataFrame(rows, "x double, y double"), [ModelSpec("m", "y", ("x",))])["m"]
    assert [tuple(r)[1:] for r in explained_shares(spark, fit, {"none": ("z",)}).collect()] == [(0.0, 0.0)]
    flat = fit_nested(spark.createDataFrame([(x, 2.0) for x, _ in rows], "x double, y double"), [ModelSpec("m", "y", ("x",))])["m"]
    assert [tuple(r)[1:] for r in explained_shares(spark, flat, {"x": ("x",)}).collect()] == [(None, None)]


def test_clustered_errors_equal_dense_algebra(spark, study, dense):
    train, x, y = dense
    residual = y - fitted(x, y)
    scores = pd.DataFrame(x * residual[:, None]).groupby([train[c] for c in causes.DAY_OF_AIRPORT]).sum().to_numpy()
    inverse = np.linalg.pinv(x.T @ x, rcond=1e-13)
    clusters, n, rank = len(scores), len(y), np.linalg.matrix_rank(x)
    want = clusters / (clusters - 1) * (n - 1) / (n - rank) * inverse @ (scores.T @ scores) @ inverse
    got = {r.term: r for r in causes.clustered_effect_errors(spark, study.data_dir).collect()}
    for term, variance in zip(study.fits["fe"].design.names, np.diag(want)):
        r = got[term]
        assert np.isclose(r.std_error, np.sqrt(variance), rtol=1e-5, atol=1e-7), term
        assert np.isclose(r.ci_high - r.ci_low, 2 * 1.959964 * r.std_error) and r.significant == (r.ci_low * r.ci_high > 0)


def test_one_cluster_gives_no_errors(spark):
    df = spark.createDataFrame([(float(i), float(i * i), "a") for i in range(6)], "x double, y double, c string")
    fit = fit_nested(df, [ModelSpec("m", "y", ("x",))])["m"]
    assert clustered_covariance(df, fit, "y", ["c"]) is None
    assert all(r.std_error is None and r.significant is None for r in effects_with_covariance(spark, fit, None).collect())


def test_aircraft_effects_equal_dense_ridge(spark, study, dense):
    train, x, y = dense
    flights = study.flights.select("row_id", "tailnum").distinct().toPandas()
    tails = train[["row_id"]].merge(flights, how="left")["tailnum"].str.strip(" ").str.upper().replace("", None)
    blocks = [x, *(pd.get_dummies(c).to_numpy(float) for c in (train["dest"], tails))]
    full = np.hstack(blocks)
    ridge = np.diag([0.0] * x.shape[1] + [20.0] * (full.shape[1] - x.shape[1]))
    effects = (np.linalg.pinv(full.T @ full + ridge, rcond=1e-13) @ full.T @ y)[-blocks[-1].shape[1]:]
    want = dict(zip(pd.get_dummies(tails).columns, effects))
    counts = tails.value_counts()
    got = causes.aircraft_delay_effects(spark, study.data_dir).collect()
    assert len(got) == len(want) == len({r.tailnum for r in got})
    for r in got:
        assert r.n == counts[r.tailnum] and np.isclose(r.effect, want[r.tailnum], rtol=1e-3, atol=1e-3)


def test_absorbed_levels_without_penalty_are_dummies(spark):
    draw = np.random.default_rng(3)
    rows = [(f"g{i % 7}", float(draw.normal()), float(draw.normal())) for i in range(80)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(5)
    design = build_design(ModelSpec("m", "y", ("x",)), {})
    fit = fit_absorbed(df, design, "y", "g", profile(df, design, "y"))
    table = pd.DataFrame(rows, columns=["g", "x", "y"])
    within = table[["x", "y"]] - table.groupby("g")[["x", "y"]].transform("mean")
    slope = (within.x * within.y).sum() / (within.x ** 2).sum()
    assert np.isclose(fit.estimates["x"], slope)
    means = table.groupby("g").apply(lambda t: (t.y - slope * t.x).mean(), include_groups=False)
    effects = {r.level: r.effect for r in fit.effects.collect()}
    assert np.allclose([effects[g] - effects["g0"] for g in means.index], means - means["g0"])


def test_level_sums_move_once_per_level(spark):
    df = spark.range(40_000).selectExpr("cast(id % 50 as string) g", "cast(id as double) x", "1.0D y").repartition(4)
    design = build_design(ModelSpec("m", "y", ("x",)), {})
    sums = level_sums(df, design, "y", profile(df, design, "y"), "g")
    assert {r.n for r in sums.collect()} == {800}
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan[plan.index("MapInPandas"):]      # rows meet before their terms are made


def test_logistic_steps_read_equal_rows_once(spark, monkeypatch):
    read = []
    monkeypatch.setattr("contrail.regression.logistic.materialize", lambda df, name: read.append(df.count()) or df)
    df = spark.range(900).selectExpr("cast(id % 3 as double) x", "id % 5 < id % 3 hit")
    design = build_design(ModelSpec("m", "hit", ("x",)), {})
    numbers = df.withColumn("hit", df.hit.cast("double"))
    beta = fit_logistic(df, design, "hit", profile(numbers, design, "hit"), penalty=0.0)
    assert read == [5]
    chance = 1 / (1 + np.exp(-beta[0] - beta[1] * np.arange(3)))
    assert np.isclose(300 * chance.sum(), 180) and np.isclose(300 * chance @ np.arange(3), 300)     # what the optimum must match


def test_severe_risk_is_the_penalised_optimum(spark, study, dense):
    train, x, y = dense
    hit = (y > 60).astype(float)
    ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    b = np.zeros(x.shape[1])
    for _ in range(60):
        chance = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + ridge, x.T @ (chance - hit) + ridge @ b)
    assert np.isclose(chance.mean(), hit.mean())
    test = study.test.toPandas()
    levels = study.fits["fe"].levels
    known = (test["carrier"].isin(levels["carrier"]) & test["origin"].isin(levels["origin"])).to_numpy()
    want = np.where(known, 1 / (1 + np.exp(-study.fits["fe"].design.matrix(test) @ b)), np.nan)
    got = forecasts.severe_delay_risk(spark, study.data_dir).toPandas().set_index("row_id").loc[test["row_id"]]
    assert (got["severe"].to_numpy() == (test["arr_delay"] > 60)).all()
    assert np.allclose(got["probability"].to_numpy(float), want, rtol=1e-3, equal_nan=True)


def test_gains_equal_plain_sums(spark, study):
    test = study.test.toPandas()
    error = {n: (test["arr_delay"] - f.design.matrix(test) @ f.beta) ** 2 for n, f in study.fits.items()}
    got = {r.model: r for r in forecasts.holdout_gain_test(spark, study.data_dir).collect()}
    for model, baseline in (("wx", "base"), ("fe", "wx")):
        gain = error[baseline] - error[model]
        days = (gain - gain.mean()).groupby([test["year"], test["month"], test["day"]]).sum()
        spread = np.sqrt(len(days) / (len(days) - 1) * (days ** 2).sum()) / len(gain)
        r = got[model]
        assert (r.baseline, r.n) == (baseline, len(gain)) and np.isclose(r.mean_gain, gain.mean()) and np.isclose(r.std_error, spread)
        assert r.better == (r.ci_low > 0)


def test_boosted_trees_find_what_lines_miss(spark):
    spec = ModelSpec("m", "y", ("x", "z"), ("c",))
    rows = [(float(i % 20), float(i // 20 % 20), "ab"[i % 2], 10.0 * (i % 20 > 9 and i // 20 % 20 > 9)) for i in range(4000)]
    df = spark.createDataFrame(rows, "x double, z double, c string, y double")
    model = fit_boosted(df, spec)
    error = predict_boosted(model, df, spec, ["y"]).agg(F.avg(F.abs(F.col("y") - F.col("predicted")))).first()[0]
    assert error < 0.5                                         # a plane misses by 2.2
    odd = spark.createDataFrame([(1.0, None, "unseen"), (None, None, None)], "x double, z double, c string")
    assert all(r.predicted is not None for r in predict_boosted(model, odd, spec, ["c"]).collect())


def test_trees_read_equal_inputs_once(spark):
    df = spark.createDataFrame([(1.0, "a", 2.0), (1.0, "a", 6.0), (1.0, None, 3.0), (None, "a", 5.0), (1.0, "a", None)], "x double, c string, y double")
    got = {(r.x, r.c): (r.y, r.n_equal) for r in equal_inputs(df, ModelSpec("m", "y", ("x",), ("c",))).collect()}
    assert got == {(1.0, "a"): (4.0, 2.0), (1.0, ""): (3.0, 1.0), (0.0, "a"): (5.0, 1.0)}


def test_boosted_trees_beat_the_mean_on_held_out_flights(spark, data_root):
    st = study_for(spark, os.path.join(data_root, "sf0.01"))
    got = forecasts.nonlinear_delay_model(spark, st.data_dir).toPandas()
    assert len(got) == st.test.count() and got["row_id"].is_unique and got["predicted_delay"].notna().all()
    mean = st.train.agg(F.avg("arr_delay")).first()[0]
    rmse = lambda p: np.sqrt(((got["arr_delay"] - p) ** 2).mean())
    assert rmse(got["predicted_delay"]) <= 0.98 * rmse(mean)
