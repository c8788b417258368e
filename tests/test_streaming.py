"""Streaming jobs: results equal the batch answer whatever the batch boundaries,
and a restart from the checkpoint neither loses nor double-counts records."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.plans.reference import reference_sql
from contrail.sources.readers import read_table
from contrail.sources.sinks import read_latest
from contrail.streaming import jobs
from contrail.streaming.upsert import LiveModelTable, read_model_table, upsert_query
from test_reference_sql import assert_same_rows


def _split(src: str, dest: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Copy the flight table into ``parts`` files in stored order (optionally only a range)."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    last = parts if last is None else last
    for i in range(first, last):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def feed(data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in ("flights", "weather", "airports", "airlines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_hourly_delay_any_batches_and_restart(spark, feed):
    folder, con = feed
    src, out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    flights = os.path.join(folder, "flights.parquet")
    _split(flights, src, 6, 0, 3)
    _run(jobs.hourly_delay_query(spark, src, out + "/r", ckpt, files_per_batch=1))
    _split(flights, src, 6, 3, 6)
    _run(jobs.hourly_delay_query(spark, src, out + "/r", ckpt, files_per_batch=2))
    got = read_latest(spark, out + "/r").toPandas()
    assert_same_rows(con.execute(reference_sql("streaming_hourly_delay_by_origin")).fetchdf(), got)


def test_daily_windows_by_event_time(spark, feed):
    folder, con = feed
    src, out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    _split(os.path.join(folder, "flights.parquet"), src, 5)
    _run(jobs.daily_window_query(spark, src, out + "/r", ckpt, files_per_batch=1))
    got = read_latest(spark, out + "/r").toPandas()
    assert_same_rows(con.execute(reference_sql("streaming_daily_delay_windows")).fetchdf(), got)


def test_enriched_flights_exactly_once(spark, feed):
    folder, con = feed
    src, out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    flights = os.path.join(folder, "flights.parquet")
    weather = read_table(spark, folder, "weather")
    _split(flights, src, 4, 0, 2)
    _run(jobs.enriched_flights_query(spark, src, weather, out + "/t", ckpt, files_per_batch=1))
    _split(flights, src, 4, 2, 4)
    _run(jobs.enriched_flights_query(spark, src, weather, out + "/t", ckpt, files_per_batch=1))
    got = spark.read.parquet(out + "/t").toPandas()
    assert got["row_id"].is_unique
    assert_same_rows(con.execute(reference_sql("streaming_enriched_flights")).fetchdf(), got)


def test_incremental_upsert_equals_batch_build(spark, feed):
    folder, con = feed
    src, out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    flights = os.path.join(folder, "flights.parquet")
    weather = read_table(spark, folder, "weather")
    _split(flights, src, 4, 0, 2)
    _run(upsert_query(spark, src, weather, out, ckpt, files_per_batch=1))
    _split(flights, src, 4, 2, 4)
    _run(upsert_query(spark, src, weather, out, ckpt, files_per_batch=1))
    got = read_model_table(spark, out).toPandas()
    assert got["row_id"].is_unique
    assert_same_rows(con.execute(reference_sql("build_model_table")).fetchdf(), got)


def test_stopped_and_repeated_batches_change_nothing(spark, feed, monkeypatch):
    folder, con = feed
    out = tempfile.mkdtemp(prefix="run-")
    flights, weather = read_table(spark, folder, "flights"), read_table(spark, folder, "weather").dropDuplicates()
    parts = [flights.filter(F.col("row_id") % 3 == i) for i in range(3)]
    table = LiveModelTable(spark, out)
    table.merge(parts[0], weather)
    state = table.state()
    table.merge(parts[0], weather)
    assert table.state() == state                               # nothing new: nothing is written
    with monkeypatch.context() as m:
        m.setattr(LiveModelTable, "_commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(parts[1], weather)
    assert table.state() == state
    table = LiveModelTable(spark, out)                          # another run goes on
    for part in (parts[1], parts[2].unionByName(parts[0])):
        table.merge(part, weather)
    assert_same_rows(con.execute(reference_sql("build_model_table")).fetchdf(), read_model_table(spark, out).toPandas())


def test_a_batch_reads_only_the_months_it_touches(spark, feed, monkeypatch):
    folder, _ = feed
    weather = read_table(spark, folder, "weather").dropDuplicates().fillna(0)
    keys = ["origin", "time_hour"]                              # every group has values: no column median is used
    flights = read_table(spark, folder, "flights").join(weather.select(keys), keys, "left_semi")
    june = flights.filter("month = 6")
    table = LiveModelTable(spark, tempfile.mkdtemp(prefix="run-"))
    table.merge(flights.filter("month < 6").unionByName(june.filter("row_id % 2 = 0")), weather)
    seen, read = [], LiveModelTable.read
    monkeypatch.setattr(LiveModelTable, "read", lambda self, name, versions:
                        seen.append((name, set(versions))) or read(self, name, versions))
    table.merge(june, weather)
    assert all(months == {"6"} for name, months in seen if name == "flights")
