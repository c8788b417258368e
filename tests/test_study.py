"""The end-to-end study writes every result once, and a rerun replaces them wholly
without removing the earlier run's files."""

import os
import tempfile

from contrail.plans import queries
from contrail.plans.study import run_delay_study, write_descriptive_results
from contrail.plans.context import study_for
from contrail.sources.sinks import VERSION_PREFIX, committed_folder, read_latest, write_table


def test_run_twice_into_one_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    first = {r.result: r.rows for r in run_delay_study(spark, folder, out).collect()}
    second = {r.result: r.rows for r in run_delay_study(spark, folder, out).collect()}
    assert first == second
    mt = study_for(spark, folder).model_table
    n = mt.count()
    assert first["build_model_table"] == n == read_latest(spark, f"{out}/build_model_table").count()
    assert spark.read.option("header", True).csv(committed_folder(spark, f"{out}/export_model_csv")).count() == n
    # Both runs' results are still there: the first as plain files, the second as a version.
    assert spark.read.parquet(f"{out}/build_model_table").count() == spark.read.option("header", True).csv(f"{out}/export_model_csv").count() == n
    assert len([d for d in os.listdir(f"{out}/build_model_table") if d.startswith(VERSION_PREFIX)]) == 1
    assert first["write_descriptive_results"] == 8
    assert first["delay_by_hour"] == 24 and first["condition_peak_pivot"] == 4
    fits = study_for(spark, folder).fits
    for name, f in fits.items():
        assert first[f"coefficients_{name}"] == len(f.design.terms)
    assert read_latest(spark, f"{out}/evaluate_holdout").count() == 3
    assert first["precip_bin_delay_means"] == queries.precip_bin_delay_means(spark, folder).count()


def test_descriptive_results_match_their_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    mt = study_for(spark, folder).model_table
    rows = {r.result: r.rows for r in write_descriptive_results(mt, out).collect()}
    assert rows["by_origin"] == queries.delay_by_origin(spark, folder).count()
    assert rows["by_month"] == queries.delay_by_month(spark, folder).count()
    assert rows["flag_contrast"] == queries.weather_flag_contrast(spark, folder).count()
    back = read_latest(spark, f"{out}/by_weekday").orderBy("dow").collect()
    want = queries.delay_by_weekday(spark, folder).orderBy("dow").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in want]


def test_unfinished_version_is_ignored(spark):
    out = tempfile.mkdtemp(prefix="run-")
    write_table(spark.range(3), f"{out}/t")
    # A newer folder without the commit marker, as a stopped write would leave.
    stopped = f"{out}/t/{VERSION_PREFIX}99999999999999999999-stopped"
    spark.range(10).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert read_latest(spark, f"{out}/t").count() == 3
    write_table(spark.range(5), f"{out}/t")
    assert read_latest(spark, f"{out}/t").count() == 5
