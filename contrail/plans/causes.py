"""Jobs on what causes delays beyond the three models, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, FACTORS, FE_MODEL
from contrail.operators import causes
from contrail.operators.cleaning import time_split
from contrail.plans.context import study_for
from contrail.regression.absorbed import fit_absorbed
from contrail.regression.attribution import clustered_covariance, effects_with_covariance, explained_shares
from contrail.regression.design import build_design, category_counts, sorted_levels
from contrail.regression.ols import profile
from contrail.regression.quantile import fit_quantiles

CFG = DEFAULT_CONFIG
Y = CFG.target
DAY_OF_AIRPORT = ("origin", "year", "month", "day")
SMOOTH_MEASURES = ("temp", "dewp", "humid", "wind_speed", "precip", "pressure", "visib")     # fit for straight lines in time


def explained_share_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of arrival delay each factor explains, alone and beyond the others."""
    return explained_shares(spark, study_for(spark, data_dir).fits["fe"], FACTORS)


def clustered_effect_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full model's effects with errors that allow for shared disturbances within an airport's day."""
    st = study_for(spark, data_dir)
    fit = st.fits["fe"]
    return effects_with_covariance(spark, fit, clustered_covariance(st.train, fit, Y, DAY_OF_AIRPORT))


def quantile_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full model's effects on the typical delay and on the latest tenth of flights."""
    st = study_for(spark, data_dir)
    fit = st.fits["fe"]
    design = fit.design
    found = fit_quantiles(st.train, design, Y, fit.profile, (0.5, 0.9))
    rows = [(q, name, float(b), loss) for q, (beta, loss) in found.items() for name, b in zip(design.names, beta)]
    return spark.createDataFrame(rows, "quantile double, term string, estimate double, mean_loss double")


def weather_lag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay with and without bad weather one and two hours before departure."""
    st = study_for(spark, data_dir)
    return causes.lagged_flag_effects(st.model_table, st.weather)


def cancellations_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and diverted flights under each weather condition."""
    st = study_for(spark, data_dir)
    return causes.cancellations_by_condition(st.flights, st.weather)


def aircraft_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays per airline by how late the same aircraft's previous flight of the day was."""
    return causes.carryover(study_for(spark, data_dir).flights)


def storm_delay_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of bad weather with its cancellations and extra minutes of delay."""
    st = study_for(spark, data_dir)
    return causes.storm_costs(st.flights, st.weather)


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather record of each airport without missing hours."""
    filled = causes.fill_hours(study_for(spark, data_dir).weather, SMOOTH_MEASURES, others=("wind_dir", "wind_gust"))
    return filled.select("origin", "time_hour", "observed", "temp", "dewp", "humid", "wind_dir", "wind_speed", "wind_gust",
                         "precip", "pressure", "visib", "n_filled")


def aircraft_delay_effects(spark: SparkSession, data_dir: str, penalty: float = 20.0) -> DataFrame:
    """How late each aircraft runs beyond what time, weather, airline, airport and destination explain.

    The penalty pulls aircraft with few flights towards 0.
    """
    st = study_for(spark, data_dir)
    train, _ = time_split(st.with_aircraft, "month", CFG.train_months, CFG.test_months)
    train = (train.dropna(subset=[Y, *FE_MODEL.numeric, *FE_MODEL.categorical])
             .withColumn("aircraft", F.nullif(F.upper(F.trim("tailnum")), F.lit(""))))
    columns = FE_MODEL.categorical + ("dest",)
    counts = category_counts(train, columns)
    # Each destination has an effect of its own, so none of them is left out as the baseline.
    levels = sorted_levels(counts)
    levels["dest"] = [None, *levels["dest"]]
    design = build_design(type(FE_MODEL)("aircraft", Y, FE_MODEL.numeric, columns), levels)
    fit = fit_absorbed(train, design, Y, "aircraft", profile(train, design, Y, counts), penalty, penalised=("dest",))
    return fit.effects.select(F.col("level").alias("tailnum"), "n", "effect")
