"""Causes of delay that the regression models leave out: earlier weather, cancellations, late aircraft, storms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.features import measure_flag
from contrail.operators.cleaning import dedupe_by_key, drop_missing_target, trim_range
from contrail.operators.joins import enrich_left, unique_dimension
from contrail.session import broadcast_if_small, join_small


def lagged_flag_effects(flights: DataFrame, weather: DataFrame, lags: Sequence[int] = (1, 2),
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean delay with and without each weather flag some hours before departure: one row per lag and flag.

    Flights are first summed per airport and hour, which all that is asked needs, so the join on the shifted
    hours is small.  Hours without a weather row, or without the flag's measure, are left out.
    """
    y, keys = cfg.target, list(cfg.join_keys)
    hourly = flights.where(F.col("time_hour").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("total"))
    observed, rows = unique_dimension(weather, keys)
    flags = F.array(*[F.struct(F.lit(rule[0]).alias("flag"), measure_flag(rule).alias("is_set")) for rule in cfg.flags])
    lag = F.explode(F.array(*[F.lit(h) for h in lags])).alias("lag_hours")
    earlier = observed.select("*", lag).select("origin", "lag_hours", (F.col("time_hour") + F.make_dt_interval(hours="lag_hours")).alias("time_hour"),
                                               flags.alias("flags"))
    met = hourly.join(broadcast_if_small(earlier, rows * len(lags)), keys).select("lag_hours", "n", "total", F.inline("flags"))
    sums = met.where("is_set is not null").groupBy("lag_hours", "flag").agg(*[
        F.sum(F.when(F.col("is_set") == wanted, F.col(c))).alias(f"{c}_{name}")
        for wanted, name in ((True, "set"), (False, "unset")) for c in ("n", "total")])
    every = flights.sparkSession.createDataFrame([(h, rule[0]) for h in lags for rule in cfg.flags], "lag_hours int, flag string")
    mean = {name: F.col(f"total_{name}") / F.col(f"n_{name}") for name in ("set", "unset")}
    return every.join(sums, ["lag_hours", "flag"], "left").select(
        "lag_hours", "flag", F.coalesce("n_set", F.lit(0)).cast("long").alias("n_set"),
        F.coalesce("n_unset", F.lit(0)).cast("long").alias("n_unset"),
        mean["set"].alias("mean_set"), mean["unset"].alias("mean_unset"), (mean["set"] - mean["unset"]).alias("effect"))


def cancellations_by_condition(flights: DataFrame, weather: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights, cancellations and diversions under each weather condition at departure; conditions may overlap.

    "normal" has every flag's measure and no flag set; flights that fall under nothing else are "unknown".
    """
    y = cfg.target
    each = dedupe_by_key(flights.select(cfg.row_id, *cfg.join_keys, "dep_time", y), cfg.row_id)
    joined = enrich_left(each, weather, cfg.join_keys, columns=[rule[1] for rule in cfg.flags])
    missing = F.col(y).isNull() | F.isnan(y)
    lost = {"n": F.lit(True), "n_cancelled": missing & F.col("dep_time").isNull(), "n_diverted": missing & F.col("dep_time").isNotNull()}
    flags = {rule[0]: F.coalesce(measure_flag(rule), F.lit(False)) for rule in cfg.flags}
    any_set, all_known = F.lit(False), F.lit(True)
    for rule in cfg.flags:
        any_set, all_known = any_set | flags[rule[0]], all_known & measure_flag(rule).isNotNull()
    conditions = {**flags, "normal": ~any_set & all_known, "unknown": ~any_set & ~all_known}
    wide = joined.agg(*[F.count_if(met & what).alias(f"{name}__{c}") for name, met in conditions.items() for c, what in lost.items()])
    stack = ", ".join(f"'{name}', " + ", ".join(f"`{name}__{c}`" for c in lost) for name in conditions)
    long = wide.selectExpr(f"stack({len(conditions)}, {stack}) as (condition, {', '.join(lost)})")
    return long.withColumn("pct_cancelled", F.when(F.col("n") > 0, 100.0 * F.col("n_cancelled") / F.col("n")))


def carryover(flights: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, severe: float = 60.0) -> DataFrame:
    """Per carrier, delays by how late the same aircraft's previous flight of the day arrived.

    ``previous`` is none, early, moderate or severe.  Tail numbers are compared without outer spaces and in
    upper case; flights without one are left out.  The order within an aircraft's day is by scheduled time,
    then record id.  A day of one aircraft holds a handful of flights, so its window stays small.
    """
    y = cfg.target
    tail = F.upper(F.trim("tailnum"))
    known = trim_range(drop_missing_target(flights, y), y, cfg.trim_low, cfg.trim_high).where(tail != "")
    each = dedupe_by_key(known.select(cfg.row_id, "carrier", tail.alias("aircraft"), "year", "month", "day", "hour", "minute", y), cfg.row_id)
    day = Window.partitionBy("aircraft", "year", "month", "day").orderBy("hour", "minute", cfg.row_id)
    before = F.lag(y).over(day)
    previous = F.when(before.isNull(), "none").when(before < 0, "early").when(before > severe, "severe").otherwise("moderate")
    return (each.select("carrier", previous.alias("previous"), y).groupBy("carrier", "previous")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_delay"),
                 (100.0 * F.avg((F.col(y) > severe).cast("double"))).alias("pct_severe")))


def _bad_weather(cfg: StudyConfig) -> Column:
    bad = F.lit(False)
    for rule in cfg.flags:
        bad = bad | F.coalesce(measure_flag(rule), F.lit(False))
    return bad


def storm_costs(flights: DataFrame, weather: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each spell of bad weather at an airport, with its flights, cancellations and extra minutes of delay.

    A spell is a run of successive hours with any weather flag set.  Extra minutes are those above the mean
    delay of the airport's flights at the same hour of day in fair weather.  Flights are summed per airport
    and hour before they meet the weather.
    """
    y, keys = cfg.target, list(cfg.join_keys)
    hours = unique_dimension(weather, keys)[0]
    hours = hours.where(F.col("origin").isNotNull() & F.col("time_hour").isNotNull()).select(*keys, _bad_weather(cfg).alias("bad"))
    # Hours of one run keep the same distance to their rank among the airport's bad hours.
    rank = F.row_number().over(Window.partitionBy("origin", "bad").orderBy("time_hour"))
    hours = hours.withColumn("run", F.when(F.col("bad"), F.col("time_hour") - F.make_dt_interval(hours=rank)))

    each = dedupe_by_key(flights.select(cfg.row_id, *keys, "dep_time", y), cfg.row_id)
    delay = F.when((F.col(y) > cfg.trim_low) & (F.col(y) < cfg.trim_high), F.col(y))
    cancelled = F.col("dep_time").isNull() & (F.col(y).isNull() | F.isnan(y))
    hourly = each.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(cancelled).alias("n_cancelled"),
                                     F.count(delay).alias("n_delays"), F.sum(delay).alias("delays"))
    met = hours.join(hourly, keys, "left").withColumn("clock", F.hour("time_hour"))
    usual = (met.where(~F.col("bad")).groupBy("origin", "clock").agg((F.sum("delays") / F.sum("n_delays")).alias("usual")))
    extra = F.col("delays") - F.col("n_delays") * F.col("usual")
    return (join_small(met.where("bad"), usual, ["origin", "clock"]).groupBy("origin", "run")
            .agg(F.min("time_hour").alias("started"), F.count(F.lit(1)).cast("int").alias("hours"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
                 F.coalesce(F.sum("n_cancelled"), F.lit(0)).cast("long").alias("n_cancelled"),
                 F.coalesce(F.sum(extra), F.lit(0.0)).alias("extra_minutes")).drop("run"))


def fill_hours(weather: DataFrame, measures: Sequence[str], others: Sequence[str] = (), longest: int = 6,
               keys: Sequence[str] = DEFAULT_CONFIG.join_keys) -> DataFrame:
    """A weather record without missing hours: one row for each hour between an airport's first and last.

    Each of ``measures`` is filled where it is missing, on the straight line in time between the nearest
    earlier and later values, unless these lie more than ``longest`` hours apart.  ``others`` are carried
    along but never filled.  ``observed`` marks stored hours, ``n_filled`` counts a row's filled values.
    """
    place, hour = keys
    stored, _ = unique_dimension(weather.where(F.col(place).isNotNull() & F.col(hour).isNotNull()), keys)
    span = stored.groupBy(place).agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    every = span.select(place, F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias(hour))
    rows = every.join(stored.select(*keys, *others, *measures, F.lit(True).alias("observed")), list(keys), "left")
    # An airport has one row per hour, so its window holds 8,760 rows a year, and a row's number tells its time.
    rows = rows.withColumn("at", F.row_number().over(Window.partitionBy(place).orderBy(hour)))
    earlier = Window.partitionBy(place).orderBy(hour).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(place).orderBy(F.desc(hour)).rowsBetween(Window.unboundedPreceding, 0)     # backwards: one pass
    point = lambda c: F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value")))
    rows = rows.withColumns({f"{c}__{side}": F.last(point(c), ignorenulls=True).over(window)
                             for c in measures for side, window in (("a", earlier), ("b", later))})

    def line(c: str) -> Column:
        a, b = F.col(f"{c}__a"), F.col(f"{c}__b")
        gap = b["at"] - a["at"]
        return F.coalesce(F.col(c), F.when(gap <= longest, a["value"] + (b["value"] - a["value"]) * (F.col("at") - a["at"]) / gap))

    filled = [(F.col(c).isNull() & line(c).isNotNull()).cast("int") for c in measures]
    total = filled[0]
    for one in filled[1:]:
        total = total + one
    return rows.select(*keys, F.coalesce("observed", F.lit(False)).alias("observed"), *others,
                       *[line(c).alias(c) for c in measures], total.alias("n_filled"))
