"""Streamed forecasts: one per flight whatever the batches, from the saved model alone."""

import os
import tempfile

import numpy as np

from contrail.operators.impute import column_medians
from contrail.plans.context import study_for
from contrail.regression.saved import load_model, save_model
from contrail.sources.readers import read_table
from contrail.streaming.forecast import SCORES, forecast_query, score_flight_feed
from test_streaming import _run, _split


def test_any_batches_and_restart_equal_one_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    st = study_for(spark, folder)
    fit = st.fits["fe"]
    src, out, ckpt, model = (tempfile.mkdtemp(prefix="run-") for _ in range(4))
    fills = column_medians(st.train, [m for m in st.cfg.measures if m != "wind_dir"])
    save_model(spark, fit, fills, model)
    flights = os.path.join(folder, "flights.parquet")
    weather = read_table(spark, folder, "weather")
    _split(flights, src, 5, 0, 3)
    _run(forecast_query(spark, src, weather, model, f"{out}/t", ckpt, files_per_batch=1))
    _split(flights, src, 5, 3, 5)
    _run(forecast_query(spark, src, weather, model, f"{out}/t", ckpt, files_per_batch=2))
    got = spark.read.schema(SCORES).parquet(f"{out}/t").toPandas().set_index("row_id").sort_index()
    once = score_flight_feed(spark, folder).toPandas().set_index("row_id").sort_index()
    assert got.index.is_unique and got.equals(once)

    # Every flight of the months is there, cancelled ones too; with all measures known, forecasts are the study's.
    months = st.flights.where("month >= 11").select("row_id").distinct().count()
    assert len(got) == months > st.test.count()
    test = st.test.toPandas().set_index("row_id")
    plain = got.loc[test.index][lambda t: (t["n_filled"] == 0) & t["predicted_delay"].notna()]
    want = fit.design.matrix(test.loc[plain.index]) @ fit.beta
    assert len(plain) and np.allclose(plain["predicted_delay"], want, rtol=1e-9)


def test_saved_model_fills_and_knows_its_levels(spark, data_root):
    fit = study_for(spark, os.path.join(data_root, "sf0.001")).fits["fe"]
    path = tempfile.mkdtemp(prefix="run-")
    save_model(spark, fit, {"temp": 5.0, "visib": None}, path)
    saved = load_model(spark, path)
    assert saved.design.names == fit.design.names and np.allclose(saved.estimates, fit.beta)
    assert {c: set(v) for c, v in saved.levels.items()} == {c: {str(x) for x in v} for c, v in fit.levels.items()}
    df = spark.createDataFrame([(None, None), (1.0, 2.0)], "temp double, visib double")
    assert [tuple(r) for r in saved.fill(df).select("temp", "visib", "n_filled").collect()] == [(5.0, None, 1), (1.0, 2.0, 0)]
