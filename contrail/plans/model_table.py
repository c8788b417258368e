"""The delay study's model table: cleaned flights, hourly weather, imputed and flagged.

Order matters and is kept: cancelled flights go first, features are derived,
weather is joined (many-to-one, validated), missing measures take their
(origin, month, dep_hour) median and then the column median, weather flags are
set, and only then are out-of-range delays trimmed, so the medians include
rows trimmed later and the test months.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, MODEL_TABLE_COLUMNS, StudyConfig
from contrail.functions.features import threshold_flags, time_features
from contrail.operators.cleaning import dedupe_by_key, drop_missing_target, drop_repeats, trim_range
from contrail.operators.impute import column_medians, group_medians, impute_global_median, \
    impute_group_median
from contrail.operators.joins import enrich_left, unique_dimension
from contrail.session import broadcast_if_small, materialize, spread

FLIGHT_COLUMNS = ("row_id", "year", "month", "day", "origin", "dest", "carrier", "flight",
                  "distance", "time_hour", "arr_delay", "dep_hour", "is_peak", "is_redeye",
                  "is_weekend", "is_holiday", "dow")


def kept_flights(flights: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, others: Sequence[str] = (),
                 distinct: Callable[[DataFrame, str], DataFrame] = dedupe_by_key) -> DataFrame:
    """Distinct flights with a known outcome, with calendar and time-of-day features, and the columns ``others``."""
    needed = ["row_id", "year", "month", "day", "sched_dep_time", "arr_delay", "carrier", "flight",
              "origin", "dest", "distance", "time_hour"]
    kept = drop_missing_target(flights.select(*needed, *others), cfg.target)
    kept = distinct(kept, cfg.row_id)
    return time_features(kept, cfg).select(*FLIGHT_COLUMNS, *others)


def enrich_flights(flights: DataFrame, weather: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG,
                   matched: str | None = None) -> DataFrame:
    """Left-join kept flights to the weather at their origin and hour (before imputation).

    Exact repeats of weather rows collapse; two different rows on one key stop
    the job with the offending keys.  A null ``time_hour`` matches nothing.
    """
    return enrich_left(kept_flights(flights, cfg), weather, cfg.join_keys, matched=matched, columns=cfg.measures)


@dataclass
class ModelTable:
    """The model table and the pieces that built it."""

    enriched: DataFrame          # kept flights joined to weather (with ``matched``), before imputation
    group_medians: DataFrame     # (origin, month, dep_hour) medians of each measure
    global_medians: dict         # column medians after the group fill
    table: DataFrame             # the model table

    def release(self) -> None:
        self.enriched.unpersist()
        self.group_medians.unpersist()


def build_model_table(flights: DataFrame, weather: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG,
                      approx: bool = False, persist: bool = True, others: Sequence[str] = ()) -> ModelTable:
    """Build the model table (lazy apart from the median aggregates it needs).

    All flights of an airport and hour have the same weather, so exact medians
    come from the number of flights of each airport and hour, and no flight is
    moved for them.  Approximate medians read the enriched flights themselves;
    with ``persist`` these are written once to the shared checkpoint folder
    for that.  Weather and group medians are joined with size-checked
    broadcasts.  ``others`` are further columns of the flights to keep.
    """
    kept = kept_flights(spread(flights), cfg, others, drop_repeats)
    weather, hours = unique_dimension(weather, cfg.join_keys)
    weather = broadcast_if_small(weather.select(*cfg.join_keys, *cfg.measures, F.lit(True).alias("matched")), hours)
    enriched = kept.join(weather, list(cfg.join_keys), "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
    measures = list(cfg.measures)
    if approx:
        weight = None
        measured = enriched = materialize(enriched, "enriched_flights") if persist else enriched
    else:
        weight = "n_flights"
        counts = kept.groupBy(*dict.fromkeys(cfg.join_keys + cfg.group_keys)).agg(F.count(F.lit(1)).alias(weight))
        measured = materialize(counts.join(weather, list(cfg.join_keys), "left"), "flights_by_hour")
    gm = group_medians(measured, measures, cfg.group_keys, approx=approx, weight=weight).cache()
    glob = column_medians(impute_group_median(measured, measures, cfg.group_keys, medians=gm), measures, approx=approx, weight=weight)
    filled = impute_global_median(impute_group_median(enriched, measures, cfg.group_keys, medians=gm), measures, glob)
    flagged = threshold_flags(filled, cfg.flags)
    table = trim_range(flagged, cfg.target, cfg.trim_low, cfg.trim_high).select(*MODEL_TABLE_COLUMNS, *others)
    return ModelTable(enriched, gm, glob, table)


def imputation_audit(enriched: DataFrame, gm: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per measure: values missing after the join, filled by group median, by column median, left.

    One aggregate over the enriched rows joined to the group medians.
    """
    measures = list(cfg.measures)
    marked = impute_group_median(enriched, measures, cfg.group_keys, medians=gm, source_col="__by_group")
    # After the group fill a value is still missing only where its whole group was;
    # the column median fills those unless the column has no value at all.
    aggs = []
    for c in measures:
        aggs += [F.sum(F.col(f"__by_group_{c}")).cast("long").alias(f"{c}__g"),
                 F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"{c}__left"),
                 F.count(F.col(c)).alias(f"{c}__have")]
    wide = marked.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__g`, `{c}__left`, `{c}__have`" for c in measures)
    long = wide.selectExpr(f"stack({len(measures)}, {stack}) as (measure, filled_group, remaining, have)")
    glob_fills = F.when(F.col("have") > 0, F.col("remaining")).otherwise(F.lit(0)).cast("long")
    still = F.when(F.col("have") > 0, F.lit(0)).otherwise(F.col("remaining")).cast("long")
    return long.select(
        "measure",
        (F.col("filled_group") + F.col("remaining")).cast("long").alias("missing"),
        F.col("filled_group").cast("long").alias("filled_group"),
        glob_fills.alias("filled_global"), still.alias("still_missing"))
