"""Forecast the delay of flights as their records arrive, from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.features import threshold_flags, time_features
from contrail.operators.cleaning import month_range
from contrail.operators.impute import column_medians
from contrail.operators.joins import unique_dimension
from contrail.plans.context import study_for
from contrail.regression.saved import load_model, save_model
from contrail.session import broadcast_if_small, scratch_path
from contrail.streaming.jobs import flight_stream, run_to_end

FLIGHT_COLUMNS = ("row_id", "year", "month", "day", "sched_dep_time", "carrier", "origin", "time_hour")
SCORES = "row_id bigint, predicted_delay double, n_filled int"


def forecast_query(spark: SparkSession, source: str, weather: DataFrame, model: str, out: str, checkpoint: str,
                   cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Append a forecast for every distinct flight of the test months to the table at ``out``.

    The model is read once from ``model``.  Measures that the weather lacks take the saved fill values.
    Records delivered again are ignored, also in later batches; a restart from ``checkpoint`` neither loses
    nor repeats a flight.  A carrier or origin that the model doesn't know gives a null forecast.
    """
    saved = load_model(spark, model)
    flights = flight_stream(spark, source, files_per_batch).select(*FLIGHT_COLUMNS)
    due = flights.where(month_range("month", cfg.test_months)).dropDuplicates([cfg.row_id])
    hours, rows = unique_dimension(weather, cfg.join_keys)
    side = broadcast_if_small(hours.select(*cfg.join_keys, *saved.fills), rows)
    filled = saved.fill(time_features(due, cfg).join(side, list(cfg.join_keys), "left"))
    scored = saved.predict(threshold_flags(filled, cfg.flags), strict=("carrier", "origin"))
    writer = (scored.select(cfg.row_id, "predicted_delay", F.col("n_filled").cast("int").alias("n_filled")).writeStream
              .outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def score_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full model with its fill values, then forecast the flights of months 11 and 12 from their feed."""
    st = study_for(spark, data_dir)
    measures = [m for m in st.cfg.measures if m in st.fits["fe"].design.names]
    model, out, checkpoint = (scratch_path(spark, name) for name in ("forecast_model", "forecasts", "forecasts_ckpt"))
    save_model(spark, st.fits["fe"], column_medians(st.train, measures), model)
    run_to_end(forecast_query(spark, f"{data_dir.rstrip('/')}/flights.parquet", st.weather, model, out, checkpoint))
    return spark.read.schema(SCORES).parquet(out)
