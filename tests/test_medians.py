"""Medians from merged value counts against medians of all rows."""

import numpy as np
import pandas as pd
import pytest

from contrail.operators.medians import (counted_column_medians, counted_group_medians, merge_counts,
                                        one_row_per_group, value_counts)

COLS = ["a", "b"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    n = 400
    df = pd.DataFrame({"g": rng.choice(["x", "y", "z"], n), "h": rng.integers(0, 3, n),
                       "a": rng.integers(0, 12, n) / 4, "b": rng.normal(size=n).round(2)})
    df.loc[rng.random(n) < 0.3, "a"] = np.nan
    df.loc[(df.g == "y") & (df.h == 1), "b"] = np.nan           # a group without any value
    df.loc[df.g == "z", "a"] = 1e6                              # ties, and fills that move the column's median
    return df


@pytest.fixture(scope="module")
def counts(spark, rows):
    schema = "g string, h long, a double, b double"
    merged = value_counts(spark.createDataFrame([], schema), COLS, ["g", "h"])
    for part in (rows[:1], rows[1:250], rows[250:]):
        batch = spark.createDataFrame(part.astype(object).where(part.notna(), None).values.tolist(), schema)
        merged = merge_counts(merged, value_counts(batch, COLS, ["g", "h"]))
    return merged.cache()


def test_group_medians_follow_from_merged_counts(rows, counts):
    got = one_row_per_group(counted_group_medians(counts, ["g", "h"]), COLS, ["g", "h"]).toPandas()
    want = rows.groupby(["g", "h"])[COLS].median().reset_index()
    pd.testing.assert_frame_equal(got.sort_values(["g", "h"]).reset_index(drop=True), want)


def test_column_medians_are_taken_after_the_group_fill(rows, counts):
    filled = rows[COLS].fillna(rows.groupby(["g", "h"])[COLS].transform("median"))
    got = counted_column_medians(counts, counted_group_medians(counts, ["g", "h"]), [*COLS, "absent"])
    assert got == {**filled.median().to_dict(), "absent": None}


def test_rows_with_a_null_key_take_no_group_median(spark):
    df = spark.createDataFrame([(None, 5.0), (None, None), ("x", 1.0), ("x", None)], "g string, a double")
    counts = value_counts(df, ["a"], ["g"])
    medians = counted_group_medians(counts, ["g"])
    assert [tuple(r) for r in medians.collect()] == [("x", "a", 1.0, 1)]
    assert counted_column_medians(counts, medians, ["a"]) == {"a": 1.0}       # of 5, 1 and the filled 1
