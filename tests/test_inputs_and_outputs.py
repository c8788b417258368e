"""Tables as folders of files, replaced inputs, strict schemas and lossless exports."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.config import ModelSpec
from contrail.operators.joins import DuplicateKeyError, unique_dimension
from contrail.plans import queries as q
from contrail.plans.model_table import enrich_flights
from contrail.regression import linalg
from contrail.regression.design import build_design, category_counts, sorted_levels
from contrail.regression.ols import fit_nested
from contrail.sources.readers import SchemaMismatch, read_table, table_stamp
from contrail.sources.sinks import export_csv, read_csv
from contrail.streaming import jobs


@pytest.fixture()
def folder_tables(sf_tiny, scratch):
    """The input tables, with the flights as a folder of three files."""
    for name in ("weather", "airports", "airlines"):
        pq.write_table(pq.read_table(f"{sf_tiny}/{name}.parquet"), f"{scratch}/{name}.parquet")
    flights = pq.read_table(f"{sf_tiny}/flights.parquet")
    os.mkdir(f"{scratch}/flights.parquet")
    size = -(-len(flights) // 3)
    for i in range(3):
        pq.write_table(flights.slice(i * size, size), f"{scratch}/flights.parquet/part-{i}.parquet")
    return scratch


def _sorted(df):
    out = df.toPandas()
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.mark.parametrize("job", [jobs.streaming_hourly_delay_by_origin, jobs.streaming_daily_delay_windows,
                                 jobs.streaming_enriched_flights, jobs.incremental_model_table_upsert])
def test_streams_read_folder_tables(spark, folder_tables, sf_tiny, job):
    pd.testing.assert_frame_equal(_sorted(job(spark, folder_tables)), _sorted(job(spark, sf_tiny)), rtol=1e-9)


def test_replaced_file_is_noticed(spark, folder_tables):
    before = q.dataset_overview(spark, folder_tables).first()[0]
    part = f"{folder_tables}/flights.parquet/part-1.parquet"
    pq.write_table(pq.read_table(part).slice(0, 10), part)
    assert q.dataset_overview(spark, folder_tables).first()[0] < before
    assert table_stamp(spark, [folder_tables + "/flights.parquet"])[0] == 3


def test_wrong_timestamp_type_fails(spark, folder_tables):
    weather = pq.read_table(f"{folder_tables}/weather.parquet")
    at = weather.schema.get_field_index("time_hour")
    zoned = weather["time_hour"].cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC"))
    pq.write_table(weather.set_column(at, "time_hour", zoned), f"{folder_tables}/weather.parquet")
    with pytest.raises(SchemaMismatch, match="time_hour"):
        read_table(spark, folder_tables, "weather")


def test_weather_rows_that_differ_in_any_column_stop_the_join(spark, sf_tiny):
    weather = read_table(spark, sf_tiny, "weather")
    clash = weather.unionByName(weather.limit(1).withColumn("day", F.col("day") + 1))
    with pytest.raises(DuplicateKeyError):
        enrich_flights(read_table(spark, sf_tiny, "flights"), clash)


def test_duplicate_key_error_tells_how_many(spark):
    rows = spark.range(60).select((F.col("id") % 30).alias("k"), "id")
    with pytest.raises(DuplicateKeyError, match="the first 20 of 30"):
        unique_dimension(rows, ["k"])


def test_csv_export_is_lossless(spark, scratch):
    values = [" JFK ", "", None, 'a"b', "a\\b", "a,b", "\\", '"', "\\N", "null"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    export_csv(df, scratch + "/csv", ["i", "v"])
    back = {r["i"]: r["v"] for r in read_csv(spark, scratch + "/csv", df.schema).collect()}
    assert back == dict(enumerate(values))


def test_weekday_levels_do_not_depend_on_the_rows(spark):
    df = spark.createDataFrame([(d, c) for d in (1, 3, 3) for c in "ba"], "dow int, carrier string")
    counts = category_counts(df, ["dow", "carrier"])
    assert counts == {"dow": {0: 0, 1: 2, 2: 0, 3: 4, 4: 0, 5: 0, 6: 0}, "carrier": {"a": 3, "b": 3}}
    design = build_design(ModelSpec("m", "arr_delay", (), ("dow", "carrier")), sorted_levels(counts))
    assert design.names == ["Intercept", *[f"dow[{d}]" for d in range(1, 7)], "carrier[b]"]
    batch = pd.DataFrame({"dow": [0, 3, 6], "carrier": ["b", "a", None]})
    assert design.matrix(batch).tolist() == [[1, 0, 0, 0, 0, 0, 0, 1], [1, 0, 0, 1, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0, 1, 0]]


def test_normality_and_beta_against_known_values():
    assert linalg.skew_z(0.0, 30) == 0.0
    assert linalg.skew_z(0.4, 100) == pytest.approx(-linalg.skew_z(-0.4, 100))
    draws = np.random.default_rng(5).normal(size=(4000, 60))
    z = (draws - draws.mean(1, keepdims=True)) / draws.std(1, keepdims=True)
    for values in ([linalg.skew_z(s, 60) for s in (z ** 3).mean(1)], [linalg.kurtosis_z(k, 60) for k in (z ** 4).mean(1)]):
        assert abs(np.mean(values)) < 0.06 and np.std(values) == pytest.approx(1, abs=0.05)
    x = 0.37     # I_x(a, 1) = x^a and I_x(2, 3) is a polynomial
    assert linalg.betainc(2.5, 1, x) == pytest.approx(x ** 2.5, rel=1e-13)
    assert linalg.betainc(2, 3, x) == pytest.approx(6 * x ** 2 - 8 * x ** 3 + 3 * x ** 4, rel=1e-13)
    assert linalg.f_sf(4.964602743730711, 1, 10) == pytest.approx(0.05, rel=1e-9)


def test_robust_covariance_equals_dense_algebra(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 2))
    y = 1 + x @ [2.0, -1.0] + rng.normal(size=300) * (1 + np.abs(x[:, 0]))
    df = spark.createDataFrame(pd.DataFrame({"arr_delay": y, "a": x[:, 0], "b": x[:, 1]}))
    fit = fit_nested(df, [ModelSpec("m", "arr_delay", ("a", "b"))])["m"]
    full = np.column_stack([np.ones(300), x])
    inverse = np.linalg.inv(full.T @ full)
    error = (y - full @ inverse @ full.T @ y) / (1 - np.einsum("ij,jk,ik->i", full, inverse, full))
    want = inverse @ (full * error[:, None] ** 2).T @ full @ inverse
    np.testing.assert_allclose(fit.cov, want, rtol=1e-7)
