"""Each job with reference SQL gives the same rows as that SQL run in DuckDB."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from contrail.plans import causes, extensions, queries, study
from contrail.plans.reference import available, reference_sql
from contrail.streaming import jobs as streaming

JOBS = {
    "build_model_table": queries.build_model_table_job,
    "incremental_model_table_upsert": streaming.incremental_model_table_upsert,
    "streaming_hourly_delay_by_origin": streaming.streaming_hourly_delay_by_origin,
    "streaming_daily_delay_windows": streaming.streaming_daily_delay_windows,
    "streaming_enriched_flights": streaming.streaming_enriched_flights,
}


def job(name):
    if name in JOBS:
        return JOBS[name]
    for mod in (queries, study, extensions, causes):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def _norm(df):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = pd.to_datetime(df[c])
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    return df


def assert_same_rows(ref, got):
    assert list(ref.columns) == list(got.columns)
    assert len(ref) == len(got)
    ref, got = _norm(ref), _norm(got)
    keys = list(ref.columns)
    ref = ref.sort_values(keys, na_position="last").reset_index(drop=True)
    got = got.sort_values(keys, na_position="last").reset_index(drop=True)
    for c in keys:
        a, b = ref[c], got[c]
        if a.dtype.kind in "fiu" and b.dtype.kind in "fiu":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)
        else:
            ok = a.astype(str) == b.astype(str)
        assert ok.all(), (c, a[~ok].head(3).tolist(), b[~ok].head(3).tolist())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("flights", "weather", "airports", "airlines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    ref = con.execute(reference_sql(name)).fetchdf()
    got = job(name)(spark, path).toPandas()
    assert_same_rows(ref, got)
