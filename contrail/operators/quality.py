"""Feed validation: defect counts for flights and weather, unknown codes, delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import join_small


def _sum_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def flight_feed_quality(raw: DataFrame, lo: float = -120.0, hi: float = 600.0) -> DataFrame:
    """Nine defect counts of a raw flight feed (NaN not yet turned into null).

    All counts after the first two are over distinct flights: copies collapse in
    one aggregation keyed by row_id (partial aggregation map-side).
    """
    d = F.col("arr_delay")
    per_flight = raw.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("arr_delay", ignorenulls=False).alias("arr_delay"),
        F.first("sched_dep_time", ignorenulls=False).alias("sched_dep_time"),
        F.first("time_hour", ignorenulls=False).alias("time_hour"))
    s = F.col("sched_dep_time")
    bad_clock = s.isNotNull() & ((F.floor(s / 100) > 23) | (F.pmod(s, F.lit(100)) > 59) | (s < 0))
    wide = per_flight.agg(
        F.sum("copies").cast("long").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_flights"),
        _sum_if(d.isNull()).alias("null_delay"),
        _sum_if(F.isnan(d)).alias("nan_delay"),
        _sum_if(d.isNotNull() & ~F.isnan(d) & ((d <= lo) | (d >= hi))).alias("out_of_range_delay"),
        _sum_if(s.isNull()).alias("null_sched_dep_time"),
        _sum_if(bad_clock).alias("bad_sched_dep_time"),
        _sum_if(F.col("time_hour").isNull()).alias("null_time_hour"))
    wide = wide.withColumn("repeated_deliveries", F.col("stored_rows") - F.col("distinct_flights"))
    checks = ["stored_rows", "distinct_flights", "repeated_deliveries", "null_delay", "nan_delay",
              "out_of_range_delay", "null_sched_dep_time", "bad_sched_dep_time", "null_time_hour"]
    stack = ", ".join(f"'{c}', CAST(COALESCE(`{c}`, 0) AS BIGINT)" for c in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (check, n)")


def weather_feed_quality(raw: DataFrame, year: int = 2013, implausible_wind: float = 200.0) -> DataFrame:
    """Per origin: stored and repeated rows, hour coverage and missing or implausible measures."""
    stored = raw.groupBy("origin").agg(F.count(F.lit(1)).alias("stored_rows"),
                                       F.count_distinct("time_hour").alias("distinct_hours"))
    distinct = raw.dropDuplicates()
    in_year = F.year("time_hour") == year
    dq = distinct.groupBy("origin").agg(
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct(F.when(in_year, F.col("time_hour"))).alias("_hours_in_year"),
        _sum_if(F.col("wind_gust").isNull()).alias("null_gust"),
        _sum_if(F.col("pressure").isNull()).alias("null_pressure"),
        _sum_if(F.col("visib").isNull()).alias("null_visib"),
        _sum_if(F.col("wind_speed") > implausible_wind).alias("implausible_wind"))
    hours = 366 * 24 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 365 * 24
    return (stored.join(dq, on="origin", how="inner")
            .select("origin", "stored_rows", "distinct_hours",
                    (F.col("stored_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                    (F.lit(hours) - F.col("_hours_in_year")).cast("long").alias("missing_hours"),
                    "null_gust", "null_pressure", "null_visib", "implausible_wind"))


def unknown_codes(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Codes of origin, dest and carrier that the reference tables do not know, with flight counts.

    Codes are first reduced to (column, code, distinct flights) with one
    aggregation, so the anti-joins run on a table of codes, not of flights.
    """
    distinct = flights.dropDuplicates(["row_id"])
    codes = (distinct.select(F.explode(F.array(
        F.struct(F.lit("origin").alias("column"), F.col("origin").alias("code")),
        F.struct(F.lit("dest").alias("column"), F.col("dest").alias("code")),
        F.struct(F.lit("carrier").alias("column"), F.col("carrier").alias("code")))).alias("c"))
        .select("c.column", "c.code").filter(F.col("code").isNotNull())
        .groupBy("column", "code").agg(F.count(F.lit(1)).alias("n")))
    known = (airports.select(F.col("faa").alias("code")).distinct()
             .select(F.explode(F.array(F.lit("origin"), F.lit("dest"))).alias("column"), "code")
             .unionByName(airlines.select(F.lit("carrier").alias("column"), F.col("carrier").alias("code")))
             .filter(F.col("code").isNotNull()).distinct())
    return join_small(codes, known, on=["column", "code"], how="left_anti").select("column", "code", "n")


def late_records(flights: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per scheduled departure date: flights, flights recorded over ``late_hours`` late, largest lag.

    ``time_hour`` is read as UTC wall time (no zone shift) against ``recorded_at``.
    """
    distinct = flights.dropDuplicates(["row_id"]).filter(F.col("time_hour").isNotNull())
    th = F.col("time_hour")
    # The wall time of time_hour taken as a UTC instant, whatever the session zone.
    event = F.make_timestamp(F.year(th), F.month(th), F.dayofmonth(th), F.hour(th), F.minute(th),
                             F.second(th).cast("decimal(16,6)"), F.lit("UTC"))
    lag_h = (F.unix_micros(F.col("recorded_at")) - F.unix_micros(event)) / 3.6e9
    return (distinct.withColumn("_lag_h", lag_h)
            .groupBy(F.to_date(th).alias("flight_date"))
            .agg(F.count(F.lit(1)).alias("n"), _sum_if(F.col("_lag_h") > late_hours).alias("n_late"),
                 F.max("_lag_h").alias("max_lag_hours")))
