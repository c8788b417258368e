"""Predictions, residuals and approximate summaries of the study against plain NumPy and pandas."""

import os

import numpy as np
import pytest
from statistics import NormalDist

from contrail.plans import queries
from contrail.plans.context import study_for


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def study(spark, folder):
    return study_for(spark, folder)


@pytest.fixture(scope="module")
def residuals(study):
    """Training rows by id with the full model's fitted values and residuals."""
    train, fit = study.train.toPandas().set_index("row_id").sort_index(), study.fits["fe"]
    fitted = fit.design.matrix(train) @ fit.beta
    return train.assign(fitted=fitted, residual=train["arr_delay"] - fitted)


@pytest.fixture(scope="module")
def errors(study):
    """Test rows by id with each model's prediction and the full model's error."""
    test = study.test.toPandas().set_index("row_id").sort_index()
    test = test.assign(**{f"pred_{n}": f.design.matrix(test) @ f.beta for n, f in study.fits.items()})
    return test.assign(error=test["arr_delay"] - test["pred_fe"])


def by_row(df):
    return df.toPandas().set_index("row_id").sort_index()


def same_histogram(got, values):
    got = got.toPandas().sort_values("bin")
    counts, edges = np.histogram(values, 50)
    assert np.allclose(got["lo"], edges[:-1]) and np.allclose(got["hi"], edges[1:])
    assert abs(got["n"] - counts).sum() <= 2                  # a value on an edge may fall to either side
    assert np.allclose(got["density"], got["n"] / got["n"].sum() / (edges[1] - edges[0]))


def test_timeline_is_the_earliest_test_flights(spark, folder, errors):
    got = queries.prediction_timeline(spark, folder, n=40).toPandas()
    want = errors.reset_index().sort_values(["time_hour", "row_id"], na_position="last").head(40).set_index("row_id").sort_index()
    got = got.set_index("row_id").sort_index()
    assert list(got.index) == list(want.index)
    for c in ("arr_delay", "pred_base", "pred_wx", "pred_fe"):
        assert np.allclose(got[c], want[c], rtol=1e-7)


def test_residual_table(spark, folder, residuals):
    got = by_row(queries.residual_table(spark, folder))
    scaled = residuals["residual"] / residuals["residual"].std()
    assert np.allclose(got["fitted"], residuals["fitted"]) and np.allclose(got["std_resid"], scaled)
    assert (got["beyond_2"] == (scaled.abs() > 2)).all()


def test_residual_and_error_histograms(spark, folder, residuals, errors):
    same_histogram(queries.residual_density(spark, folder), residuals["residual"])
    same_histogram(queries.prediction_error_histogram(spark, folder), errors["error"])


def test_normal_plot_positions_and_line(spark, folder, residuals):
    got = queries.residual_normal_qq(spark, folder, n=300).toPandas().sort_values("position")
    n = len(got)
    place = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    place[-1] = 0.5 ** (1 / n)
    place[0] = 1 - place[-1]
    assert n == 300 and np.allclose(got["theoretical"], [NormalDist().inv_cdf(p) for p in place])
    assert (np.diff(got["sample"]) >= 0).all()
    assert all(np.abs(residuals["residual"] - v).min() < 1e-7 for v in got["sample"])
    slope, intercept = np.polyfit(got["theoretical"], got["sample"], 1)
    assert np.allclose(got["slope"], slope) and np.allclose(got["intercept"], intercept)


def test_errors_and_their_trend(spark, folder, errors):
    got = by_row(queries.prediction_errors(spark, folder))
    assert np.allclose(got["error"], errors["error"]) and np.allclose(got["abs_error"], errors["error"].abs())
    assert np.allclose(got["mean_error"], errors["error"].mean())
    trend = by_row(queries.error_trend(spark, folder))
    slope, intercept = np.polyfit(errors["arr_delay"], errors["error"].abs(), 1)
    assert np.allclose(trend["slope"], slope) and np.allclose(trend["trend"], intercept + slope * errors["arr_delay"])


def test_wald_statistic_of_all_slopes(spark, folder, study):
    for r in queries.robust_wald_test(spark, folder).collect():
        fit = study.fits[r.model]
        if fit.cov is None:
            assert r.f_stat is None
            continue
        b, cov = fit.beta[1:], fit.cov[1:, 1:]
        rank = np.linalg.matrix_rank(cov, hermitian=True)
        assert (r.df_num, r.df_den) == (rank, fit.n - fit.rank)
        assert np.isclose(r.f_stat, b @ np.linalg.pinv(cov, hermitian=True) @ b / rank, rtol=1e-4) and 0 <= r.p_value <= 1


def test_approximate_summaries_are_close(spark, folder, study):
    table = study.model_table.toPandas()
    for r in queries.approx_delay_quantiles_by_origin(spark, folder).collect():
        delays = np.sort(table.loc[table["origin"] == r.origin, "arr_delay"])
        assert r.n == len(delays)
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90), (0.99, r.p99)):
            low, high = np.searchsorted(delays, value, "left"), np.searchsorted(delays, value, "right")
            assert low - 1 <= share * len(delays) + 1 and high + 1 >= share * len(delays) - 1
    flights = study.flights.toPandas().drop_duplicates("row_id").dropna(subset=["tailnum"])
    planes = flights.assign(t=flights["tailnum"].str.strip(" ").str.upper()).groupby("carrier")["t"].nunique()
    for r in queries.approx_distinct_tailnums_by_carrier(spark, folder).collect():
        assert abs(r.approx_planes - planes[r.carrier]) <= max(1, 0.05 * planes[r.carrier])
    filled = by_row(queries.approx_weather_imputation(spark, folder))
    exact = table.set_index("row_id").sort_index()
    assert (filled.index == exact.index).all() and np.isclose(filled["temp"], exact["temp"]).mean() > 0.95
