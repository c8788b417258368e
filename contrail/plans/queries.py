"""The delay study's jobs, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds flights, weather, airports and airlines as Parquet.  Jobs
that write results put them under a fresh folder in the session's shared
checkpoint location and return what they read back.  Jobs over the model
table share one persisted model table and one set of fitted models per
session and input folder (see :mod:`contrail.plans.context`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.config import (DEFAULT_CONFIG, EXPORT_COLUMNS, KEY_EFFECT_TERMS, MONTH_LABELS, PEAK_LABELS,
                             WEEKDAY_LABELS)
from contrail.functions.features import time_features
from contrail.operators import aggregates as A
from contrail.operators import distributions as D
from contrail.operators import quality as Q
from contrail.operators.cleaning import dedupe_by_key
from contrail.operators.joins import duplicate_keys
from contrail.operators.sampling import capped_group_sample, sample_n, top_k
from contrail.plans.context import study_for
from contrail.plans.model_table import build_model_table, imputation_audit
from contrail.regression import inference as I
from contrail.regression import scoring as S
from contrail.session import join_small, scratch_path
from contrail.sources.readers import load_report, read_raw, table_path
from contrail.sources.schemas import FLIGHTS_SCHEMA
from contrail.sources.sinks import export_csv, partition_counts, read_csv, write_table

CFG = DEFAULT_CONFIG
Y = CFG.target


def _mt(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_for(spark, data_dir).model_table


# ---- sources and preparation ---------------------------------------------------------------

def load_study_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NaN cells turned into nulls per input table (fails on a schema mismatch)."""
    return load_report(spark, data_dir)


def build_model_table_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the model table and write it (replacing any earlier output); returns it read back."""
    st = study_for(spark, data_dir)
    return write_table(st.model_table, out or scratch_path(spark, "model_table"))


def weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept flights left-joined to their departure weather, before imputation."""
    e = study_for(spark, data_dir).built.enriched
    return e.select("row_id", "origin", "time_hour", "matched", *CFG.measures)


def flight_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and time-of-day features for every distinct flight, cancelled ones included."""
    st = study_for(spark, data_dir)
    needed = st.flights.select("row_id", "year", "month", "day", "sched_dep_time", "time_hour")
    f = time_features(dedupe_by_key(needed, "row_id"), CFG)
    return f.select("row_id", F.make_date("year", "month", "day").alias("flight_date"), "dow",
                    "is_weekend", "is_holiday", "dep_hour", "is_peak", "is_redeye")


def weather_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each weather measure per (origin, month, dep_hour) over the joined flights."""
    gm = study_for(spark, data_dir).built.group_medians
    return gm.select("origin", "month", "dep_hour", *CFG.measures)


def weather_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weather values filled by group medians, by column medians, and left missing."""
    b = study_for(spark, data_dir).built
    return imputation_audit(b.enriched, b.group_medians, CFG)


def duplicate_weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather keys held by two or more stored rows, with copies and distinct versions."""
    w = study_for(spark, data_dir).weather
    return duplicate_keys(w, CFG.join_keys).select("origin", "time_hour", "copies", "versions")


def export_model_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the model table as CSV (header, 26 columns, month once) and read it back."""
    mt = _mt(spark, data_dir)
    path = out or scratch_path(spark, "model_csv")
    export_csv(mt, path, EXPORT_COLUMNS)
    schema = mt.select(*EXPORT_COLUMNS).schema
    return read_csv(spark, path, schema)


def model_table_month_partitions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the model table partitioned by month; rows per written partition."""
    path = out or scratch_path(spark, "model_table_by_month")
    write_table(_mt(spark, data_dir), path, partition_by=["month"])
    return partition_counts(spark, path, "month").select(F.col("month").cast("int"), "rows")


def model_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month and the split (train months 1-10, test 11-12) each month belongs to."""
    lo, hi = CFG.train_months
    split = F.when(F.col("month").between(lo, hi), "train").when(
        F.col("month").between(*CFG.test_months), "test")
    return (_mt(spark, data_dir).groupBy("month").agg(F.count(F.lit(1)).alias("n"))
            .select("month", split.alias("split"), "n"))


# ---- descriptive summaries ------------------------------------------------------------------

def dataset_overview(spark, data_dir):
    return A.overview(_mt(spark, data_dir))


def delay_describe(spark, data_dir):
    return A.describe(_mt(spark, data_dir), Y)


def delay_threshold_shares(spark, data_dir):
    return A.threshold_shares(_mt(spark, data_dir), Y)


def delay_by_origin(spark, data_dir):
    return A.grouped_stats(_mt(spark, data_dir), "origin", Y)


def delay_by_month(spark, data_dir):
    return A.stats_by_month(_mt(spark, data_dir), Y)


def delay_by_weekday(spark, data_dir):
    return A.stats_by_weekday(_mt(spark, data_dir), Y)


def delay_by_peak(spark, data_dir):
    return A.stats_by_peak(_mt(spark, data_dir), Y)


def delay_by_hour(spark, data_dir):
    return A.mean_by_hour(_mt(spark, data_dir), Y)


def weather_flag_contrast(spark, data_dir):
    return A.flag_contrast(_mt(spark, data_dir), CFG.flag_names, Y)


def weather_condition_summary(spark, data_dir):
    return A.condition_summary(_mt(spark, data_dir), CFG.flag_names, Y)


def condition_peak_interaction(spark, data_dir):
    return A.condition_interaction(_mt(spark, data_dir), CFG.flag_names, "is_peak", Y)


def condition_peak_pivot(spark, data_dir):
    return A.interaction_pivot(_mt(spark, data_dir), CFG.flag_names, "is_peak", Y)


def condition_summary_by_origin(spark, data_dir):
    return A.condition_summary_by(_mt(spark, data_dir), CFG.flag_names, "origin", Y)


def labelled_delay_summaries(spark, data_dir):
    dims = {"dow": WEEKDAY_LABELS, "month": MONTH_LABELS, "is_peak": PEAK_LABELS}
    return A.labelled_summaries(_mt(spark, data_dir), dims, Y)


def severe_delay_share_by_hour_weather(spark, data_dir):
    return A.shares_by(_mt(spark, data_dir), ["dep_hour", "is_precip"], Y)


def carrier_delay_summary(spark, data_dir):
    """Mean delay per airline with its stored name, ranked from most delayed (ties share a rank)."""
    st = study_for(spark, data_dir)
    g = A.grouped_stats(st.model_table, "carrier", Y, std=False).cache()
    names = st.table("airlines").select("carrier", F.col("name").alias("airline_name"))
    j = join_small(g, names, on="carrier", how="left")
    # One row per carrier: ranking the aggregate in one window is bounded by the carrier count.
    rank = F.rank().over(Window.orderBy(F.col("mean_delay").desc()))
    return j.select("carrier", "airline_name", "n", "mean_delay", rank.cast("int").alias("delay_rank"))


def top_destinations_by_traffic(spark, data_dir, k: int = 20):
    """The k busiest destinations with trimmed airport names, mean delay and traffic rank."""
    st = study_for(spark, data_dir)
    g = A.grouped_stats(st.model_table, "dest", Y, std=False)
    top = top_k(g, [F.col("n").desc(), F.col("dest").asc()], k).cache()
    names = st.table("airports").select(F.col("faa").alias("dest"), F.trim("name").alias("airport_name"))
    j = join_small(top, names, on="dest", how="left")
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("dest").asc()))
    return j.select("dest", "airport_name", "n", "mean_delay", rank.cast("int").alias("traffic_rank"))


# ---- distributions and samples --------------------------------------------------------------

def delay_histogram(spark, data_dir):
    h = D.histogram(_mt(spark, data_dir), Y, bins=50, with_center=True)
    return h.select("bin", "lo", "hi", "n", "density", F.col("mean_value").alias("mean_delay"),
                    F.col("median_value").alias("median_delay"))


def delay_density_by_origin(spark, data_dir):
    return D.grouped_density(_mt(spark, data_dir), Y, "origin", -50.0, 100.0, 30)


def delay_box_stats_by_origin(spark, data_dir):
    return D.box_stats(_mt(spark, data_dir), Y, "origin")


def capped_origin_sample(spark, data_dir):
    s = capped_group_sample(_mt(spark, data_dir).select("row_id", "origin", Y), "origin",
                            above=10_000, n=8_000, seed=CFG.seed)
    return s.select("row_id", "origin", Y)


def sampled_box_stats_by_origin(spark, data_dir):
    """Box-plot statistics per airport over the capped per-airport sample."""
    return D.box_stats(capped_origin_sample(spark, data_dir), Y, "origin")


def random_row_sample(spark, data_dir, n: int = 5000):
    return sample_n(_mt(spark, data_dir).select("row_id", Y), n=n, seed=CFG.seed)


def precip_bin_delay_means(spark, data_dir):
    return D.quantile_bin_means(study_for(spark, data_dir).test, "precip", Y, 20)


def visib_bin_delay_means(spark, data_dir):
    return D.quantile_bin_means(study_for(spark, data_dir).test, "visib", Y, 20)


# ---- feed quality ----------------------------------------------------------------------------

def flight_feed_quality(spark, data_dir):
    raw = read_raw(spark, table_path(data_dir, "flights"), FLIGHTS_SCHEMA, "flights")
    return Q.flight_feed_quality(raw, CFG.trim_low, CFG.trim_high)


def weather_feed_quality(spark, data_dir):
    return Q.weather_feed_quality(study_for(spark, data_dir).weather)


def unknown_reference_codes(spark, data_dir):
    st = study_for(spark, data_dir)
    return Q.unknown_codes(st.flights, st.table("airports"), st.table("airlines"))


def late_record_report(spark, data_dir):
    return Q.late_records(study_for(spark, data_dir).flights)


# ---- models -----------------------------------------------------------------------------------

def _fits(spark, data_dir):
    return study_for(spark, data_dir).fits


def fit_delay_models(spark, data_dir, out: str | None = None):
    """Fit base, wx and fe on the training months; write one coefficient table per model."""
    fits = _fits(spark, data_dir)
    root = out or scratch_path(spark, "coefficients")
    for name in fits:
        write_table(I.coefficient_table(spark, {name: fits[name]}), f"{root}/coefficients_{name}")
    return I.coefficient_table(spark, fits)


def design_matrix_terms(spark, data_dir):
    return I.design_terms(spark, _fits(spark, data_dir))


def hc3_covariance(spark, data_dir):
    return I.covariance_table(spark, _fits(spark, data_dir))


def fit_statistics(spark, data_dir):
    return I.fit_statistics(spark, _fits(spark, data_dir))


def robust_wald_test(spark, data_dir):
    return I.wald_table(spark, _fits(spark, data_dir))


def residual_normality(spark, data_dir):
    return I.normality_table(spark, _fits(spark, data_dir))


def key_effects(spark, data_dir):
    return I.key_effects(spark, _fits(spark, data_dir)["fe"], KEY_EFFECT_TERMS)


def carrier_effect_ranking(spark, data_dir):
    return I.level_effects(spark, _fits(spark, data_dir)["fe"], "carrier")


def durbin_watson(spark, data_dir):
    """Durbin-Watson of each model's training residuals ordered by (time_hour nulls last, row_id)."""
    st = study_for(spark, data_dir)
    fits = st.fits
    res = st.train.select("row_id", "time_hour", *[
        (F.col(Y) - S.prediction(f, strict=False)).alias(f"e_{n}") for n, f in fits.items()])
    order = [F.col("time_hour").asc_nulls_last(), F.col("row_id").asc()]
    dw = S.durbin_watson(res, [f"e_{n}" for n in fits], order)
    return spark.createDataFrame([(n, dw[f"e_{n}"]) for n in fits], "model string, dw double")


def predict_test_delays(spark, data_dir):
    st = study_for(spark, data_dir)
    return S.predict(st.test, st.fits).select("row_id", Y, *[f"pred_{n}" for n in st.fits])


def evaluate_holdout(spark, data_dir, out: str | None = None):
    """Training fit beside test RMSE and MAE per model; writes the test performance table."""
    st = study_for(spark, data_dir)
    fits = st.fits
    m = S.holdout_metrics(st.test, fits, Y)
    train = spark.createDataFrame([(n, f.n, f.r2, f.adj_r2) for n, f in fits.items()],
                                  "model string, n_train bigint, r2 double, adj_r2 double")
    res = (train.join(m, on="model", how="inner")
           .select("model", "n_train", F.col("n_test").cast("long").alias("n_test"), "r2", "adj_r2",
                   "test_rmse", "test_mae"))
    return write_table(res, out or scratch_path(spark, "test_performance"))


def prediction_timeline(spark, data_dir, n: int = 3000):
    st = study_for(spark, data_dir)
    scored = S.predict(st.test, st.fits)
    first = top_k(scored, [F.col("time_hour").asc_nulls_last(), F.col("row_id").asc()], n)
    return first.select("row_id", "time_hour", Y, *[f"pred_{m}" for m in st.fits])


def residual_table(spark, data_dir):
    st = study_for(spark, data_dir)
    return S.residual_table(st.train, st.fits["fe"], Y)


def residual_density(spark, data_dir):
    h = D.histogram(residual_table(spark, data_dir), "residual", bins=50)
    return h.select("bin", "lo", "hi", "n", "density")


def residual_normal_qq(spark, data_dir, n: int = 5000):
    st = study_for(spark, data_dir)
    res = S.residuals(st.train, st.fits["fe"], Y).select("row_id", "residual")
    return S.normal_qq(res, "residual", n=n, seed=CFG.seed).select(
        "position", "theoretical", "sample", "slope", "intercept")


def prediction_errors(spark, data_dir):
    st = study_for(spark, data_dir)
    return S.error_table(st.test, st.fits["fe"], Y).select("row_id", "error", "abs_error", "mean_error")


def prediction_error_histogram(spark, data_dir):
    h = D.histogram(prediction_errors(spark, data_dir), "error", bins=50)
    return h.select("bin", "lo", "hi", "n", "density")


def error_trend(spark, data_dir):
    st = study_for(spark, data_dir)
    e = S.error_table(st.test, st.fits["fe"], Y)
    slope, icpt = S.trend_line(e, "abs_error", Y)
    return e.select("row_id", Y, "abs_error", F.lit(slope).cast("double").alias("slope"),
                    F.lit(icpt).cast("double").alias("intercept"),
                    (F.lit(icpt) + F.lit(slope) * F.col(Y)).cast("double").alias("trend"))


# ---- approximate variants for very large inputs ------------------------------------------

def approx_delay_quantiles_by_origin(spark, data_dir, accuracy: int = 1000):
    """Per origin: exact count and approximate 25/50/75/90/99th percentiles (one pass)."""
    mt = _mt(spark, data_dir)
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    q = F.percentile_approx(F.col(Y), probs, accuracy)
    return (mt.groupBy("origin").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("origin", "n", *[F.col("_q")[i].alias(n) for i, n in
                                     enumerate(["p25", "p50", "p75", "p90", "p99"])]))


def approx_distinct_tailnums_by_carrier(spark, data_dir, rsd: float = 0.01):
    """Per carrier: approximate distinct normalised tail numbers and exact distinct flights."""
    f = study_for(spark, data_dir).flights.filter(F.col("tailnum").isNotNull())
    per_flight = f.dropDuplicates(["row_id"])
    return per_flight.groupBy("carrier").agg(
        F.approx_count_distinct(F.upper(F.trim("tailnum")), rsd).alias("approx_planes"),
        F.count(F.lit(1)).alias("n_flights"))


def approx_weather_imputation(spark, data_dir):
    """Model-table rows with weather imputed from approximate group and column medians."""
    st = study_for(spark, data_dir)
    b = build_model_table(st.flights, st.weather, CFG, approx=True)
    measures = [m for m in CFG.measures if m != "wind_dir"]
    return b.table.select("row_id", *measures)


# ---- further views of the study --------------------------------------------------------------

def delay_by_carrier_month(spark, data_dir):
    """Count and mean delay per carrier and month: each airline's seasonal profile."""
    return A.grouped_stats(_mt(spark, data_dir), ["carrier", "month"], Y, std=False)


def residual_by_origin_month(spark, data_dir):
    """Mean fixed-effects residual per airport and month over all model-table rows
    (training and test months), showing where and when the model under-predicts.
    A carrier or origin unseen in the training months fails the job, as in scoring."""
    st = study_for(spark, data_dir)
    r = S.residuals(st.model_table, st.fits["fe"], Y, strict=True)
    return r.groupBy("origin", "month").agg(F.count(F.lit(1)).alias("n"),
                                            F.avg("residual").alias("mean_residual"),
                                            F.avg(F.abs("residual")).alias("mean_abs_residual"))
