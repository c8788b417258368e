"""Least squares with HC3 errors against known answers and a dense NumPy brute force."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.config import KEY_EFFECT_TERMS
from contrail.config import ModelSpec
from contrail.plans.context import study_for
from contrail.regression import inference as I
from contrail.regression import scoring as S
from contrail.regression.design import build_design, linear_predictor
from contrail.regression.linalg import f_sf
from contrail.regression.ols import fit_nested


@pytest.fixture(scope="module")
def small_fit(spark):
    x = [1, 2, 3, 4, 5, 6]
    y = [2, 3, 7, 6, 12, 9]
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "row_id long, x double, y double").repartition(3)
    return df, fit_nested(df, [ModelSpec("m", "y", ("x",))])["m"]


def test_full_rank_fit(small_fit):
    _, f = small_fit
    assert np.allclose(f.beta, [0.4, 1.742857], atol=1e-6)
    assert np.allclose(f.std_error, [1.607438, 0.672014], atol=1e-6)  # HC3, not classical
    assert math.isclose(f.r2, 0.764851, abs_tol=1e-6) and math.isclose(f.adj_r2, 0.706064, abs_tol=1e-6)
    assert math.isclose(f.log_lik, -11.519726, abs_tol=1e-6)
    assert math.isclose(f.aic, 27.039451, abs_tol=1e-6) and math.isclose(f.bic, 26.622970, abs_tol=1e-6)
    norm = I.normality_rows(f)
    assert math.isclose(norm[2], 0.627585, abs_tol=1e-6) and math.isclose(norm[3], 1.997782, abs_tol=1e-6)
    assert math.isclose(norm[4], 0.644973, abs_tol=1e-6)


def test_durbin_watson_and_in_sample_errors(spark, small_fit):
    df, f = small_fit
    res = df.select("x", (F.col("y") - S.prediction(f, strict=False)).alias("e"))
    dw = S.durbin_watson(res, ["e"], [F.col("x").asc()], partitions=3)["e"]
    assert math.isclose(dw, 3.291209, abs_tol=1e-6)
    m = S.holdout_metrics(df, {"m": f}, "y").collect()[0]
    assert math.isclose(m.test_rmse, 1.650397, abs_tol=1e-6) and math.isclose(m.test_mae, 1.419048, abs_tol=1e-6)


def test_minimum_norm_weekend(spark):
    rows = [(0, 0, 9.0), (0, 0, 11.0), (5, 1, 12.0), (5, 1, 14.0), (6, 1, 18.0), (6, 1, 20.0)]
    df = spark.createDataFrame(rows, "dow int, is_weekend int, y double")
    f = fit_nested(df, [ModelSpec("w", "y", ("is_weekend",), ("dow",))])["w"]
    est = dict(zip(f.design.names, f.beta))
    assert f.rank == 3
    assert math.isclose(est["Intercept"], 10.0, abs_tol=1e-9)
    assert math.isclose(est["dow[5]"], -1.0, abs_tol=1e-9) and math.isclose(est["dow[6]"], 5.0, abs_tol=1e-9)
    assert math.isclose(est["is_weekend"], 4.0, abs_tol=1e-9)
    ident = dict(zip(f.design.names, f.identified))
    assert not ident["is_weekend"] and not ident["dow[5]"] and ident["Intercept"]


def test_leverage_one_gives_null_errors(spark):
    # Carrier "Z" has a single row, so its dummy gives that row leverage 1.
    rows = [("A", 1.0, 2.0), ("A", 2.0, 3.5), ("A", 3.0, 7.0), ("B", 1.0, 1.0), ("B", 2.0, 4.0), ("Z", 5.0, 9.0)]
    df = spark.createDataFrame(rows, "carrier string, x double, y double")
    f = fit_nested(df, [ModelSpec("c", "y", ("x",), ("carrier",))])["c"]
    assert f.cov is None and f.leverage_one >= 1
    assert all(r[3] is None for r in I.coefficient_rows(f))


def test_unseen_level_fails_prediction(spark):
    train = spark.createDataFrame([("A", 1.0, 2.0), ("A", 2.0, 3.0), ("B", 3.0, 5.0), ("B", 1.0, 1.0)],
                                  "carrier string, x double, y double")
    f = fit_nested(train, [ModelSpec("c", "y", ("x",), ("carrier",))])["c"]
    test = spark.createDataFrame([("C", 1.0, 2.0)], "carrier string, x double, y double")
    with pytest.raises(Exception, match="unseen in training"):
        S.predict(test, {"c": f}).collect()


def test_prediction_picks_each_category_s_coefficient_once(spark):
    levels = {"c": ["A", "B", "C"], "d": [0, 1]}
    design = build_design(ModelSpec("m", "y", ("x",), ("c", "d")), levels)
    predicted = linear_predictor(design, np.array([1.0, 2.0, 10.0, 20.0, 100.0]))
    rows = [("A", 0, 1.0, 3.0), ("B", 1, 1.0, 113.0), ("C", 0, 2.0, 25.0), ("Z", 1, 0.0, 101.0), (None, None, 0.0, 1.0), ("B", 0, None, None)]
    df = spark.createDataFrame(rows, "c string, d int, x double, want double").withColumn("got", predicted)
    assert all(r.got == r.want for r in df.collect())
    assert df._jdf.queryExecution().analyzed().toString().count("CASE WHEN") == 2      # one for each column, not for each level


def test_f_distribution_tail():
    # For d1 = 2 the F tail has the closed form (1 + 2 f / d2) ** (-d2 / 2).
    assert math.isclose(f_sf(3.0, 2, 10), 1.6 ** -5, rel_tol=1e-10)
    assert math.isclose(f_sf(1.0, 4, 4), 0.5, rel_tol=1e-10)


def test_matches_dense_brute_force(spark, data_root):
    st = study_for(spark, os.path.join(data_root, "sf0.001"))
    fits = st.fits
    train = st.train.toPandas()
    test = st.test.toPandas()
    for name, f in fits.items():
        x = f.design.matrix(train)
        y = train["arr_delay"].to_numpy()
        b = np.linalg.pinv(x, rcond=1e-12) @ y
        e = y - x @ b
        g = np.linalg.pinv(x.T @ x, rcond=1e-12)
        h = np.einsum("ij,jk,ik->i", x, g, x)
        v = g @ ((x * (e ** 2 / (1 - h) ** 2)[:, None]).T @ x) @ g
        assert f.rank == np.linalg.matrix_rank(x)
        assert np.allclose(f.beta, b, rtol=1e-7, atol=1e-7), name
        assert np.allclose(f.std_error, np.sqrt(np.diag(v)), rtol=1e-5, atol=1e-7), name
        assert math.isclose(f.r2, 1 - e @ e / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-9)
        # Residuals are orthogonal to the design; leverages sum to the rank.
        assert np.abs(x.T @ e).max() < 1e-6 * np.abs(y).sum()
        assert math.isclose(h.sum(), f.rank, rel_tol=1e-6)
        pred = f.design.matrix(test) @ b
        got = S.predict(st.test, {name: f}).select("row_id", f"pred_{name}").toPandas()
        merged = test[["row_id"]].assign(p=pred).merge(got, on="row_id")
        assert np.allclose(merged["p"], merged[f"pred_{name}"], rtol=1e-7, atol=1e-7)


def test_training_fit_never_worsens_with_more_terms(spark, data_root):
    fits = study_for(spark, os.path.join(data_root, "sf0.001")).fits
    assert fits["base"].r2 <= fits["wx"].r2 + 1e-12 <= fits["fe"].r2 + 2e-12
    assert {"base", "wx", "fe"} == set(fits)
    assert fits["base"].n == fits["wx"].n == fits["fe"].n


def test_key_effects_and_ranking(spark, data_root):
    fits = study_for(spark, os.path.join(data_root, "sf0.001")).fits
    terms = KEY_EFFECT_TERMS + ("not_a_term",)
    ke = {r.term: r for r in I.key_effects(spark, fits["fe"], terms).collect()}
    assert (ke["not_a_term"].estimate, ke["not_a_term"].ci_low, ke["not_a_term"].significant) == (0.0, 0.0, False)
    assert ke["is_precip"].ci_low < ke["is_precip"].estimate < ke["is_precip"].ci_high
    ranks = I.level_effects(spark, fits["fe"], "carrier").collect()
    base = [r for r in ranks if r.estimate == 0.0 and r.ci_low == 0.0]
    assert len(base) >= 1 and sorted(r.effect_rank for r in ranks)[0] == 1


def test_rolling_backtest_matches_brute_force(spark, data_root):
    from contrail.config import DEFAULT_CONFIG
    from contrail.plans.extensions import rolling_month_backtest
    from contrail.regression.design import build_design

    folder = os.path.join(data_root, "sf0.001")
    got = {(r.model, r.test_month): r for r in rolling_month_backtest(spark, folder).collect()}
    mt = study_for(spark, folder).model_table.toPandas()
    for k in (4, 8, 12):
        train, test = mt[mt.month < k], mt[mt.month == k]
        levels = {c: sorted(train[c].unique().tolist(), key=lambda v: str(v).encode()) for c in ("dow", "carrier", "origin")}
        levels["dow"] = sorted(train["dow"].unique().tolist())
        unseen = any(not set(test[c]).issubset(levels[c]) for c in ("carrier", "origin"))
        for spec in DEFAULT_CONFIG.models:
            r = got[(spec.name, k)]
            assert r.n_train == len(train) and r.n_test == len(test)
            if unseen:
                assert r.rmse is None
                continue
            d = build_design(spec, levels)
            b = np.linalg.pinv(d.matrix(train), rcond=1e-12) @ train["arr_delay"].to_numpy()
            e = test["arr_delay"].to_numpy() - d.matrix(test) @ b
            assert math.isclose(r.rmse, float(np.sqrt(np.mean(e ** 2))), rel_tol=1e-7)
            assert math.isclose(r.mae, float(np.mean(np.abs(e))), rel_tol=1e-7)


def test_destination_effects_match_brute_force(spark, data_root):
    from contrail.config import FE_MODEL
    from contrail.plans.extensions import fe_model_with_dest_effects
    from contrail.regression.design import build_design

    folder = os.path.join(data_root, "sf0.001")
    got = {r.term: r for r in fe_model_with_dest_effects(spark, folder).collect()}
    train = study_for(spark, folder).train.toPandas()
    cats = FE_MODEL.categorical + ("dest",)
    levels = {c: sorted(train[c].unique().tolist(), key=lambda v: str(v).encode() if isinstance(v, str) else v)
              for c in cats}
    spec = ModelSpec("d", "arr_delay", FE_MODEL.numeric, cats)
    d = build_design(spec, levels)
    b = np.linalg.pinv(d.matrix(train), rcond=1e-12) @ train["arr_delay"].to_numpy()
    est = dict(zip(d.names, b))
    assert len(got) == 16 and "is_weekend" not in got
    for t, r in got.items():
        assert r.n == len(train)
        assert math.isclose(r.estimate, est[t], rel_tol=1e-4, abs_tol=1e-6), t


def test_per_origin_models_match_brute_force(spark, data_root):
    from contrail.config import WX_MODEL
    from contrail.plans.extensions import per_origin_delay_models
    from contrail.regression.design import build_design

    folder = os.path.join(data_root, "sf0.001")
    got = per_origin_delay_models(spark, folder).toPandas()
    train = study_for(spark, folder).train.toPandas()
    d = build_design(WX_MODEL, {"dow": sorted(train["dow"].unique().tolist())})
    for origin, part in train.groupby("origin"):
        b = np.linalg.pinv(d.matrix(part), rcond=1e-12) @ part["arr_delay"].to_numpy()
        mine = got[got.origin == origin].set_index("term")
        assert (mine["n"] == len(part)).all()
        for t, v in zip(d.names, b):
            assert math.isclose(mine.loc[t, "estimate"], v, rel_tol=1e-6, abs_tol=1e-6), (origin, t)


def test_residual_by_origin_month_matches_pandas(spark, data_root):
    from contrail.plans.queries import residual_by_origin_month

    folder = os.path.join(data_root, "sf0.001")
    st = study_for(spark, folder)
    f = st.fits["fe"]
    mt = st.model_table.toPandas()
    mt = mt[mt.carrier.isin(f.levels["carrier"]) & mt.origin.isin(f.levels["origin"])]
    mt = mt.assign(residual=mt["arr_delay"] - f.design.matrix(mt) @ f.beta)
    want = mt.groupby(["origin", "month"])["residual"].agg(["count", "mean"]).reset_index()
    got = residual_by_origin_month(spark, folder).toPandas().merge(want, on=["origin", "month"])
    assert len(got) == len(want)
    assert (got["n"] == got["count"]).all()
    assert np.allclose(got["mean_residual"], got["mean"], rtol=1e-9, atol=1e-9)
