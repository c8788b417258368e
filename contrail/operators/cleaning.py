"""Row filters, de-duplication, projection and the month split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import broadcast_if_small, materialize


def drop_missing_target(df: DataFrame, y: str = "arr_delay") -> DataFrame:
    """Remove rows whose outcome is null or NaN (cancelled or diverted flights)."""
    return df.filter(F.col(y).isNotNull() & ~F.isnan(F.col(y)))


def dedupe_by_key(df: DataFrame, key: str | Sequence[str] = "row_id", exact_copies: bool = True) -> DataFrame:
    """Keep one row per key, for feeds that re-deliver records.

    With ``exact_copies`` (rows sharing a key are identical), this is a plain
    ``distinct`` over the given columns: a hash aggregate on the whole row,
    code-generated, with a map-side partial step, so a record delivered many
    times collapses inside each task before the shuffle.  Otherwise one
    arbitrary row per key is kept (``dropDuplicates``, a sort-based aggregate).
    Project the needed columns first: the fewer columns, the cheaper.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.distinct() if exact_copies else df.dropDuplicates(keys)


def drop_repeats(df: DataFrame, key: str = "row_id") -> DataFrame:
    """The distinct rows of ``df``, for large tables in which few keys occur again.

    Equal rows share their ``key``, so that only keys are shuffled to find those that repeat; all other rows
    stay where they are.  If too many repeat to be sent to every task, all rows are compared instead, once.
    As when rows are compared, -0.0 becomes 0.0.
    """
    df = df.withColumns({c: F.col(c) + F.lit(0.0) for c, kind in df.dtypes if kind == "double"})
    again = df.groupBy(F.col(key).alias("again")).count().where("count > 1").select("again")
    again = materialize(again, "repeated-keys")
    n = again.count()
    if not n:
        return df
    small = broadcast_if_small(again, n)
    if small is again:
        return materialize(df.distinct(), "distinct-rows")
    same = F.col(key).eqNullSafe(F.col("again"))
    return df.join(small, same, "left_anti").unionByName(df.join(small, same, "left_semi").distinct())


def trim_range(df: DataFrame, y: str = "arr_delay", lo: float = -120.0, hi: float = 600.0,
               closed: bool = False) -> DataFrame:
    """Keep rows with lo < y < hi (or lo <= y <= hi when ``closed``); rows are dropped, not clamped."""
    c = F.col(y)
    return df.filter(c.between(lo, hi) if closed else (c > lo) & (c < hi))


def month_range(col: str, months: tuple[int, int]):
    return F.col(col).between(months[0], months[1])


def time_split(df: DataFrame, col: str = "month", train: tuple[int, int] = (1, 10),
               test: tuple[int, int] = (11, 12)) -> tuple[DataFrame, DataFrame]:
    """Training and test frames from inclusive month ranges (the year is ignored)."""
    return df.filter(month_range(col, train)), df.filter(month_range(col, test))
