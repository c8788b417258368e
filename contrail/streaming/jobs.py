"""Structured Streaming versions of the study's flight-feed jobs.

Flight records arrive as Parquet files in a folder and are read with the file
stream source, in stored order, in batches of any size.  Re-delivered records
(same ``row_id``) are dropped with streaming de-duplication, which keeps the
seen ids in the state store; on a large cluster that state lives in the
RocksDB state store provider.  Every query checkpoints to a folder it is
given, so a restart after a stop resumes from the last committed batch with
no loss and no double counting.

Aggregations run in complete mode and each micro-batch replaces a small
result folder through ``foreachBatch`` (idempotent on replay); the enriched
flight table is appended through the exactly-once file sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.features import scheduled_hour
from contrail.operators.cleaning import drop_missing_target, trim_range
from contrail.operators.joins import unique_dimension
from contrail.session import broadcast_if_small, scratch_path
from contrail.sources.readers import nan_to_null, read_table
from contrail.sources.sinks import hadoop_path, new_version, read_latest, remove_own_version
from contrail.sources.schemas import FLIGHTS_SCHEMA


def flight_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Flight records from a Parquet table, a folder of files or a single file, as a stream."""
    r = spark.readStream.schema(FLIGHTS_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    fs, path = hadoop_path(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        folder, name = os.path.split(source.rstrip("/"))
        r = r.option("pathGlobFilter", name)
        source = folder
    return nan_to_null(r.parquet(source))


def _valid_rows(stream: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Known, in-range delays; exact copies are removed after filtering (same outcome)."""
    kept = trim_range(drop_missing_target(stream, cfg.target), cfg.target, cfg.trim_low, cfg.trim_high)
    return kept.dropDuplicates([cfg.row_id])


def _replace_each_batch(path: str):
    """Write each batch's complete result as a new version under ``path``.

    Once a newer version is committed, the one this query wrote before it in
    the same run is removed; versions of earlier runs are left in place.
    """
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        folder = new_version(path)
        batch.write.mode("errorifexists").parquet(folder)
        for old in written:
            remove_own_version(batch.sparkSession, old)
        written[:] = [folder]
    return write


def hourly_delay_query(spark: SparkSession, source: str, out: str, checkpoint: str,
                       cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Count and mean arrival delay per (origin, dep_hour), kept current as records arrive."""
    rows = _valid_rows(flight_stream(spark, source, files_per_batch), cfg)
    agg = (rows.withColumn("dep_hour", scheduled_hour())
           .groupBy("origin", "dep_hour")
           .agg(F.count(F.lit(1)).alias("n"), F.avg(cfg.target).alias("mean_delay")))
    w = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_replace_each_batch(out)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def daily_window_query(spark: SparkSession, source: str, out: str, checkpoint: str,
                       cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Event-time daily windows of delay per origin; late records still count (no watermark drop)."""
    rows = _valid_rows(flight_stream(spark, source, files_per_batch), cfg).filter(F.col("time_hour").isNotNull())
    agg = (rows.groupBy("origin", F.window("time_hour", "1 day").alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg(cfg.target).alias("mean_delay"),
                F.max(cfg.target).alias("max_delay"))
           .select("origin", F.col("w.start").alias("window_start"), "n", "mean_delay", "max_delay"))
    w = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_replace_each_batch(out)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


ENRICHED_COLUMNS = ("row_id", "carrier", "origin", "dest", "time_hour", "arr_delay")


def enriched_flights_query(spark: SparkSession, source: str, weather: DataFrame, out: str, checkpoint: str,
                           cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Every distinct flight record with the weather at its origin and hour, appended to ``out``.

    Weather is static: exact repeats collapse, its keys are checked unique, and
    it is broadcast when its checked size allows (a stream-static left join).
    """
    flights = flight_stream(spark, source, files_per_batch).dropDuplicates([cfg.row_id])
    dim, n = unique_dimension(weather, cfg.join_keys)
    side = broadcast_if_small(dim.select(*cfg.join_keys, *cfg.measures), n)
    enriched = (flights.select(*ENRICHED_COLUMNS).join(side, on=list(cfg.join_keys), how="left")
                .select(*ENRICHED_COLUMNS, *cfg.measures))
    w = (enriched.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def run_to_end(q: StreamingQuery) -> None:
    """Wait for a query that stops by itself, and raise its error if it failed."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def streaming_hourly_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "hourly_delay"), scratch_path(spark, "hourly_delay_ckpt")
    run_to_end(hourly_delay_query(spark, f"{data_dir.rstrip('/')}/flights.parquet", out, ckpt))
    return read_latest(spark, out)


def streaming_daily_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "daily_windows"), scratch_path(spark, "daily_windows_ckpt")
    run_to_end(daily_window_query(spark, f"{data_dir.rstrip('/')}/flights.parquet", out, ckpt))
    return read_latest(spark, out)


def streaming_enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "enriched_flights"), scratch_path(spark, "enriched_flights_ckpt")
    weather = read_table(spark, data_dir, "weather")
    run_to_end(enriched_flights_query(spark, f"{data_dir.rstrip('/')}/flights.parquet", weather, out, ckpt))
    return spark.read.parquet(out)


def incremental_model_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from contrail.streaming.upsert import read_model_table, upsert_query
    out, ckpt = scratch_path(spark, "model_table_live"), scratch_path(spark, "model_table_live_ckpt")
    weather = read_table(spark, data_dir, "weather")
    run_to_end(upsert_query(spark, f"{data_dir.rstrip('/')}/flights.parquet", weather, out, ckpt))
    return read_model_table(spark, out)
