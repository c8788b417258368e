"""Declared schemas of the four study inputs."""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHTS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("dep_time", T.IntegerType()),
    T.StructField("sched_dep_time", T.IntegerType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_time", T.IntegerType()),
    T.StructField("sched_arr_time", T.IntegerType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight", T.IntegerType()),
    T.StructField("tailnum", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("air_time", T.DoubleType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("time_hour", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("dewp", T.DoubleType()),
    T.StructField("humid", T.DoubleType()),
    T.StructField("wind_dir", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_gust", T.DoubleType()),
    T.StructField("precip", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("visib", T.DoubleType()),
    T.StructField("time_hour", T.TimestampNTZType()),
])

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("faa", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("alt", T.IntegerType()),
    T.StructField("tz", T.IntegerType()),
    T.StructField("dst", T.StringType()),
    T.StructField("tzone", T.StringType()),
])

AIRLINES_SCHEMA = T.StructType([
    T.StructField("carrier", T.StringType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
}
