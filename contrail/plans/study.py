"""The delay study end to end: read, build the model table once, summarise, fit, evaluate.

:func:`run_delay_study` takes an input folder and an output folder.  The model
table is written first and every later step reads that written copy, so the
raw join and imputation run once.  Each result is a new committed version in
its own folder (see :mod:`contrail.sources.sinks`), so a rerun after a stop
replaces every result with no partial or doubled results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, EXPORT_COLUMNS, StudyConfig
from contrail.operators import aggregates as A
from contrail.operators import distributions as D
from contrail.operators.cleaning import time_split
from contrail.plans.context import study_for
from contrail.plans.model_table import build_model_table
from contrail.regression import inference as I
from contrail.regression import scoring as S
from contrail.regression.ols import fit_nested
from contrail.session import scratch_path
from contrail.sources.readers import load_report, read_table
from contrail.sources.sinks import export_csv, write_table


def descriptive_results(mt: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The eight descriptive summaries of a model table, by result name."""
    y = cfg.target
    return {
        "overview": A.overview(mt),
        "describe": A.describe(mt, y),
        "threshold_shares": A.threshold_shares(mt, y),
        "by_origin": A.grouped_stats(mt, "origin", y),
        "by_month": A.stats_by_month(mt, y),
        "by_weekday": A.stats_by_weekday(mt, y),
        "by_peak": A.stats_by_peak(mt, y),
        "flag_contrast": A.flag_contrast(mt, cfg.flag_names, y),
    }


def _write_all(tables: dict[str, DataFrame], root: str) -> list[tuple[str, int]]:
    out = []
    for name, df in tables.items():
        back = write_table(df, f"{root.rstrip('/')}/{name}")
        out.append((name, back.count()))
    return out


def write_descriptive_results(mt: DataFrame, out: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write each descriptive summary to ``out/<name>``; returns (result, rows written)."""
    rows = _write_all(descriptive_results(mt, cfg), out)
    return mt.sparkSession.createDataFrame(rows, "result string, rows bigint")


def write_descriptive_results_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return write_descriptive_results(study_for(spark, data_dir).model_table,
                                     out or scratch_path(spark, "descriptive"))


def run_delay_study(spark: SparkSession, data_dir: str, out: str,
                    cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the whole study from ``data_dir`` into ``out``; one (result, rows) row per result."""
    root = out.rstrip("/")
    y = cfg.target
    written: list[tuple[str, int]] = []

    report = write_table(load_report(spark, data_dir), f"{root}/load_study_tables")
    written.append(("load_study_tables", report.count()))

    flights, weather = read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "weather")
    built = build_model_table(flights, weather, cfg)
    mt = write_table(built.table, f"{root}/build_model_table")
    built.release()

    n_mt = mt.count()
    written.append(("build_model_table", n_mt))
    export_csv(mt, f"{root}/export_model_csv", EXPORT_COLUMNS)
    written.append(("export_model_csv", n_mt))  # one CSV line per model-table row

    desc = descriptive_results(mt, cfg)
    rows = _write_all(desc, f"{root}/write_descriptive_results")
    written.append(("write_descriptive_results", len(rows)))  # that job returns one row per table

    train, test = time_split(mt, "month", cfg.train_months, cfg.test_months)
    fits = fit_nested(train, cfg.models)
    for name, f in fits.items():
        coef = write_table(I.coefficient_table(spark, {name: f}), f"{root}/fit_delay_models/coefficients_{name}")
        written.append((f"coefficients_{name}", coef.count()))

    metrics = S.holdout_metrics(test, fits, y)
    train_fit = spark.createDataFrame([(n, f.n, f.r2, f.adj_r2) for n, f in fits.items()],
                                      "model string, n_train bigint, r2 double, adj_r2 double")
    perf = (train_fit.join(metrics, on="model").select(
        "model", "n_train", F.col("n_test").cast("long").alias("n_test"), "r2", "adj_r2", "test_rmse", "test_mae"))
    extra = {
        "evaluate_holdout": perf,
        "delay_by_hour": A.mean_by_hour(mt, y),
        "condition_peak_pivot": A.interaction_pivot(mt, cfg.flag_names, "is_peak", y),
        "precip_bin_delay_means": D.quantile_bin_means(test, "precip", y, 20),
        "visib_bin_delay_means": D.quantile_bin_means(test, "visib", y, 20),
    }
    written += _write_all(extra, root)
    return spark.createDataFrame(written, "result string, rows bigint")


def run_delay_study_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return run_delay_study(spark, data_dir, out or scratch_path(spark, "delay_study"))
