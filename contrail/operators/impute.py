"""Median imputation: per-group medians first, then column medians.

Group medians are one grouped aggregation (partial aggregation map-side, a
small result) joined back with a size-checked broadcast, instead of a window
that would shuffle every row onto its group's task.  Column medians are a
single aggregate whose handful of values reach the driver as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import join_small


def _median(c: str, approx: bool, accuracy: int, weight: str | None = None):
    if weight:
        return F.percentile(F.col(c), 0.5, F.col(weight))
    if approx:
        return F.percentile_approx(F.col(c), 0.5, accuracy)
    return F.median(F.col(c))


def group_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str], approx: bool = False,
                  accuracy: int = 10_000, weight: str | None = None) -> DataFrame:
    """Median of each column per group, over the rows given (nulls ignored).

    ``weight`` names a column with the number of rows that each row stands for; such medians are exact.

    Exact medians average the two middle values of an even count; an
    all-missing group gives null.  ``approx`` uses ``percentile_approx``, whose
    answer is an observed value within 1/accuracy of the median's rank.
    """
    return df.groupBy(*by).agg(*[_median(c, approx, accuracy, weight).cast("double").alias(c) for c in cols])


def impute_group_median(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                        medians: DataFrame | None = None, approx: bool = False,
                        source_col: str | None = None) -> DataFrame:
    """Fill missing values with their group's median; observed values are kept.

    With ``source_col``, also adds one 0/1 column per measure
    (``{source_col}_{c}``) marking the values this step filled.
    """
    if medians is None:
        medians = group_medians(df, cols, by, approx=approx)
    renamed = medians.select(*by, *[F.col(c).alias(f"__gm_{c}") for c in cols])
    joined = join_small(df, renamed, on=list(by), how="left")
    fills = {c: F.coalesce(F.col(c), F.col(f"__gm_{c}")) for c in cols}
    if source_col:
        for c in cols:
            joined = joined.withColumn(
                f"{source_col}_{c}",
                (F.col(c).isNull() & F.col(f"__gm_{c}").isNotNull()).cast("int"))
    return joined.withColumns(fills).drop(*[f"__gm_{c}" for c in cols])


def column_medians(df: DataFrame, cols: Sequence[str], approx: bool = False,
                   accuracy: int = 10_000, weight: str | None = None) -> dict[str, float | None]:
    """Median of each column over all rows (one aggregate; ``len(cols)`` values to the driver)."""
    row = df.agg(*[_median(c, approx, accuracy, weight).cast("double").alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def impute_global_median(df: DataFrame, cols: Sequence[str],
                         values: dict[str, float | None] | None = None, approx: bool = False) -> DataFrame:
    """Fill what remains missing with the column median (taken over ``df`` as given)."""
    if values is None:
        values = column_medians(df, cols, approx=approx)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(values[c]).cast("double")) for c in cols})
