"""Small hand-built inputs with known answers for each operator."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG as CFG
from contrail.functions.features import scheduled_hour, threshold_flags, time_features
from contrail.functions.stats import normal_quantile
from contrail.operators import aggregates as A
from contrail.operators import distributions as D
from contrail.operators.cleaning import dedupe_by_key, drop_missing_target, drop_repeats, time_split, trim_range
from contrail.operators.impute import column_medians, group_medians, impute_global_median, impute_group_median
from contrail.operators.joins import DuplicateKeyError, duplicate_keys, enrich_left
from contrail.operators.sampling import capped_group_sample, sample_n


def test_missing_and_trim(spark):
    rows = [(1, None), (2, float("nan")), (3, -120.0), (4, -119.0), (5, 599.0), (6, 600.0)]
    df = spark.createDataFrame(rows, "row_id long, arr_delay double")
    kept = trim_range(drop_missing_target(df))
    assert sorted(r.arr_delay for r in kept.collect()) == [-119.0, 599.0]
    closed = trim_range(drop_missing_target(df), closed=True)
    assert sorted(r.arr_delay for r in closed.collect()) == [-120.0, -119.0, 599.0, 600.0]


def test_weather_flags_never_null(spark):
    rows = [(0.0, 3.0, 15.0), (0.01, 2.99, 14.99), (None, None, None)]
    df = spark.createDataFrame(rows, "precip double, visib double, wind_speed double")
    out = threshold_flags(df, CFG.flags).collect()
    assert [(r.is_precip, r.low_vis, r.high_wind) for r in out] == [(0, 0, 1), (1, 1, 0), (0, 0, 0)]


def test_calendar_and_holiday(spark):
    rows = [(2013, 7, 4), (2013, 7, 6), (2013, 7, 8)]
    df = spark.createDataFrame([(i, *r, 900, None) for i, r in enumerate(rows)],
                               "row_id long, year int, month int, day int, sched_dep_time int, time_hour timestamp_ntz")
    out = time_features(df, CFG).orderBy("row_id").collect()
    assert [r.dow for r in out] == [3, 5, 0]
    assert [r.is_weekend for r in out] == [0, 1, 0]
    assert [r.is_holiday for r in out] == [1, 0, 0]


def test_scheduled_hour_fallbacks(spark):
    ts = dt.datetime(2013, 3, 1, 14, 0)
    rows = [(517, None), (59, None), (2400, None), (-5, None), (None, ts), (None, None)]
    df = spark.createDataFrame(rows, "sched_dep_time int, time_hour timestamp_ntz")
    assert [r.h for r in df.select(scheduled_hour().alias("h")).collect()] == [5, 0, 23, 0, 14, 0]


def test_daypart_flags(spark):
    hours = [5, 6, 7, 9, 10, 16, 19, 20]
    df = spark.createDataFrame([(h * 100, None) for h in hours], "sched_dep_time int, time_hour timestamp_ntz")
    df = df.withColumns({"year": F.lit(2013), "month": F.lit(3), "day": F.lit(1)})
    out = time_features(df, CFG).collect()
    assert [r.dep_hour for r in out if r.is_redeye] == [5]
    assert [r.dep_hour for r in out if r.is_peak] == [7, 9, 16, 19]


def test_dedupe_exact_copies(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 2.0), (2, 3.0), (2, 3.0), (2, 3.0)], "row_id long, v double")
    assert dedupe_by_key(df.repartition(3)).count() == 2


def test_repeats_go_without_moving_other_rows(spark, monkeypatch):
    rows = [(1, 2.0), (1, 2.0), (2, None), (2, None), (2, 3.0), (3, 5.0), (None, 1.0), (None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "row_id long, v double").repartition(3)
    want = sorted(set(rows), key=str)
    assert sorted(map(tuple, drop_repeats(df).collect()), key=str) == want
    single = df.where("row_id = 3 or v = 4")
    assert "Aggregate" not in drop_repeats(single)._jdf.queryExecution().analyzed().toString()      # no repeats: nothing to compare
    assert str(drop_repeats(single.withColumn("v", F.lit(-0.0))).first().v) == "0.0"
    monkeypatch.setattr("contrail.operators.cleaning.broadcast_if_small", lambda side, n: side)      # as for many repeats
    assert sorted(map(tuple, drop_repeats(df).collect()), key=str) == want


def test_medians_of_counted_rows(spark):
    counted = spark.createDataFrame([("a", 1.0, 3), ("a", 5.0, 2), ("a", None, 9), ("b", 2.0, 1), ("b", 4.0, 1), ("c", None, 2)],
                                    "g string, v double, n long")
    got = {r.g: r.v for r in group_medians(counted, ["v"], ["g"], weight="n").collect()}
    assert got == {"a": 1.0, "b": 3.0, "c": None}
    assert column_medians(counted, ["v"], weight="n") == {"v": 2.0}


def test_duplicate_keys_stop_the_join(spark):
    ts = dt.datetime(2013, 1, 1, 5)
    facts = spark.createDataFrame([(1, "A", ts)], "row_id long, origin string, time_hour timestamp_ntz")
    # Two different weather rows for a key that no flight uses, plus an exact repeat and a null key.
    dim = spark.createDataFrame(
        [("B", ts, 1.0), ("B", ts, 2.0), ("A", ts, 5.0), ("A", ts, 5.0), (None, ts, 1.0), (None, ts, 2.0)],
        "origin string, time_hour timestamp_ntz, temp double")
    keys = duplicate_keys(dim, ["origin", "time_hour"]).orderBy("origin").collect()
    assert [(r.origin, r.copies, r.versions) for r in keys] == [("A", 2, 1), ("B", 2, 2)]
    with pytest.raises(DuplicateKeyError) as err:
        enrich_left(facts, dim, ["origin", "time_hour"])
    assert err.value.keys == [("B", ts)]
    ok = enrich_left(facts, dim.filter(F.col("origin") == "A"), ["origin", "time_hour"], matched="matched")
    assert [(r.temp, r.matched) for r in ok.collect()] == [(5.0, True)]


def test_null_join_key_matches_nothing(spark):
    facts = spark.createDataFrame([(1, "A", None)], "row_id long, origin string, time_hour timestamp_ntz")
    dim = spark.createDataFrame([("A", None, 1.0)], "origin string, time_hour timestamp_ntz, temp double")
    out = enrich_left(facts, dim, ["origin", "time_hour"], matched="matched").collect()
    assert out[0].temp is None and out[0].matched is False


def test_group_then_column_median(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("a", None), ("b", 10.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    filled = impute_group_median(df, ["v"], ["g"])
    med = column_medians(filled, ["v"])
    assert med["v"] == 2.0  # a median taken before the group fill would be 3
    out = impute_global_median(filled, ["v"], med).collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append(r.v)
    assert sorted(by["a"]) == [1.0, 2.0, 2.0, 3.0]
    assert by["c"] == [2.0]


def test_describe_and_box_stats(spark):
    df = spark.createDataFrame([("x", float(v)) for v in (1, 2, 3, 4, 100)], "origin string, arr_delay double")
    d = A.describe(df).collect()[0]
    assert d.mean == 22.0 and abs(d.std - 43.617657) < 1e-6
    assert (d.q25, d.median, d.q75) == (2.0, 3.0, 4.0)
    b = D.box_stats(df, "arr_delay", "origin").collect()[0]
    assert (b.whisker_low, b.whisker_high, b.n_outliers) == (1.0, 4.0, 1)


def test_grouped_mean_is_not_rounded(spark):
    df = spark.createDataFrame([("x", 0.0), ("x", 0.0), ("x", 0.0), ("x", 1.0)], "origin string, arr_delay double")
    assert A.grouped_stats(df, "origin").collect()[0].mean_delay == 0.25


def test_weekday_mean_of_means_is_unweighted(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 0.0), (0, 0.0), (1, 8.0)], "dow int, arr_delay double")
    rows = {r.dow: r for r in A.stats_by_weekday(df).collect()}
    assert rows[0].mean_of_means == 4.0
    assert rows[1].above_average and not rows[0].above_average


@pytest.fixture()
def condition_rows(spark):
    # Off-peak delays: 0 (no flag), 10 (rain), 30 (rain and wind), 20 (wind).
    rows = [(0.0, 0, 0, 0, 0), (10.0, 1, 0, 0, 0), (30.0, 1, 0, 1, 0), (20.0, 0, 0, 1, 0)]
    return spark.createDataFrame(rows, "arr_delay double, is_precip int, low_vis int, high_wind int, is_peak int")


def test_flag_contrast_and_conditions(condition_rows):
    fc = {r.flag: r for r in A.flag_contrast(condition_rows, CFG.flag_names).collect()}
    assert set(fc) == {"is_precip", "high_wind"}
    assert fc["is_precip"].mean_set == 20.0 and fc["is_precip"].mean_unset == 10.0
    cs = {r.condition: r for r in A.condition_summary(condition_rows, CFG.flag_names).collect()}
    assert cs["normal"].mean_delay == 0.0 and cs["normal"].n == 1
    assert cs["low_vis"].n == 0 and cs["low_vis"].mean_delay is None
    assert len(cs) == 4


def test_interaction_and_pivot(condition_rows):
    inter = A.condition_interaction(condition_rows, CFG.flag_names).collect()
    assert len(inter) == 3
    piv = {r.condition: r for r in A.interaction_pivot(condition_rows, CFG.flag_names).collect()}
    assert len(piv) == 4
    assert all(r.peak_mean == 0.0 for r in piv.values())
    assert piv["is_precip"].offpeak_mean == 20.0 and piv["low_vis"].offpeak_mean == 0.0


def test_mean_by_hour_always_24_rows(spark):
    df = spark.createDataFrame([(5, 1.0), (5, 3.0), (23, 4.0)], "dep_hour int, arr_delay double")
    out = {r.dep_hour: r for r in A.mean_by_hour(df).collect()}
    assert len(out) == 24
    assert out[5].mean_delay == 2.0 and out[0].n == 0 and out[0].mean_delay is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    h = D.histogram(df, "v", bins=2).orderBy("bin").collect()
    assert [r.n for r in h] == [2, 3]
    assert [r.density for r in h] == [0.2, 0.3]
    const = D.histogram(spark.createDataFrame([(7.0,), (7.0,)], "v double"), "v", bins=2).orderBy("bin").collect()
    assert (const[0].lo, const[-1].hi) == (6.5, 7.5) and sum(r.n for r in const) == 2


def test_histogram_counts_sum_to_n_and_integrate_to_one(spark):
    vals = [(-3.3,), (0.1,), (0.1,), (2.9999999,), (5.0,), (11.0,), (None,)]
    h = D.histogram(spark.createDataFrame(vals, "v double"), "v", bins=7).collect()
    assert sum(r.n for r in h) == 6
    assert abs(sum(r.density * (r.hi - r.lo) for r in h) - 1.0) < 1e-12
    assert D.histogram(spark.createDataFrame([(None,), (None,)], "v double"), "v").count() == 0


def test_histogram_works_out_a_derived_column_once_per_row(spark):
    x = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double").repartition(2)
    h = D.histogram(x.select(F.when(F.col("x") != 2, F.hypot("x", F.lit(0.0))).alias("v")), "v", bins=2)
    assert h._jdf.queryExecution().optimizedPlan().toString().count("HYPOT") == 1
    assert [r.n for r in h.orderBy("bin").collect()] == [1, 1]


def test_quantile_bins(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in (0, 0, 0, 0, 0, 1, 2, 3, 4)], "x double, y double")
    out = D.quantile_bin_means(df, "x", "y", bins=4).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in out] == [(0.0, 2.0, 7), (2.0, 4.0, 2)]
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert D.quantile_bin_means(const, "x", "y", bins=4).count() == 0


def test_capped_group_sample_sizes_and_stability(spark):
    base = spark.range(20_001).select(F.col("id").alias("row_id"),
                                      F.when(F.col("id") < 10_000, "small").otherwise("big").alias("origin"),
                                      F.lit(1.0).alias("arr_delay"))
    s1 = capped_group_sample(base, "origin", above=10_000, n=8_000)
    counts = {r.origin: r["count"] for r in s1.groupBy("origin").count().collect()}
    assert counts == {"small": 10_000, "big": 8_000}
    s2 = capped_group_sample(base.repartition(7), "origin", above=10_000, n=8_000)
    assert s1.select("row_id").subtract(s2.select("row_id")).count() == 0


def test_sample_n_exact_and_partition_independent(spark):
    base = spark.range(50_000).select(F.col("id").alias("row_id"), (F.col("id") % 7).cast("double").alias("v"))
    a = sample_n(base, 5000)
    b = sample_n(base.repartition(11), 5000)
    assert a.count() == 5000 and a.select("row_id").distinct().count() == 5000
    assert a.select("row_id").subtract(b.select("row_id")).count() == 0
    assert sample_n(base.limit(10), 5000).count() == 10


def test_time_split_ignores_year(spark):
    df = spark.createDataFrame([(2013, m) for m in range(1, 13)] + [(2014, 1)], "year int, month int")
    train, test = time_split(df)
    assert train.count() == 11 and test.count() == 2


def test_normal_quantile(spark):
    ps = [0.5, 0.975, 0.001, 1e-10, 0.9999]
    expect = [0.0, 1.959963984540054, -3.090232306167814, -6.361340902404056, 3.719016485455709]
    got = spark.createDataFrame([(p,) for p in ps], "p double").select(normal_quantile(F.col("p")).alias("q")).collect()
    for g, e in zip(got, expect):
        assert math.isclose(g.q, e, rel_tol=1e-12, abs_tol=1e-12)


def test_broadcast_needs_rows_and_bytes_in_bounds(spark):
    from contrail.session import broadcast_if_small, estimated_bytes

    df = spark.createDataFrame([(1, "a", 2.0)], "k int, s string, v double")
    # 8 bytes of row overhead + int 4 + string 20 + double 8
    assert estimated_bytes(df, 10) == 400
    hinted = "broadcast" in broadcast_if_small(df, 10)._jdf.queryExecution().logical().toString().lower()
    assert hinted
    too_wide = broadcast_if_small(df, 10, byte_limit=399)
    assert "broadcast" not in too_wide._jdf.queryExecution().logical().toString().lower()
    too_long = broadcast_if_small(df, 10, row_limit=9)
    assert "broadcast" not in too_long._jdf.queryExecution().logical().toString().lower()
    joined = spark.range(100).select(F.col("id").cast("int").alias("k")).join(broadcast_if_small(df, 1), "k")
    assert joined.count() == 1
