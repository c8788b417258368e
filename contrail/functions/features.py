"""Column expressions for calendar, clock and weather features.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """0/1 integer flag that is 0, never null, when the predicate is null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def flight_date(year="year", month="month", day="day") -> Column:
    return F.make_date(F.col(year), F.col(month), F.col(day))


def weekday(date: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6 (``dayofweek`` starts Sunday = 1)."""
    return F.weekday(date)


def holiday_flag(date: Column, holidays: Iterable[dt.date]) -> Column:
    return flag(date.isin([F.lit(d) for d in holidays]))


def scheduled_hour(hhmm: str = "sched_dep_time", fallback_ts: str = "time_hour") -> Column:
    """Hour of an HHMM clock value (517 -> 5), else the fallback timestamp's hour, else 0.

    The result is clamped to 0..23, so 2400 gives 23.
    """
    hundreds = (F.col(hhmm) / 100).cast("int")  # truncating division, as HHMM div 100
    raw = F.coalesce(hundreds, F.hour(F.col(fallback_ts)), F.lit(0))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(23)).cast("int")


def daypart_flags(hour: Column, peak_hours: Iterable[int], redeye: tuple[int, int]) -> dict[str, Column]:
    return {
        "is_peak": flag(hour.isin(list(peak_hours))),
        "is_redeye": flag(hour.between(redeye[0], redeye[1])),
    }


def calendar_features(df: DataFrame, holidays: Iterable[dt.date], date_col: str | None = None) -> DataFrame:
    """Add ``dow`` (Monday 0), ``is_weekend`` (dow >= 5) and ``is_holiday``."""
    date = F.col(date_col) if date_col else flight_date()
    return df.withColumns({
        "dow": weekday(date),
        "is_weekend": flag(weekday(date) >= 5),
        "is_holiday": holiday_flag(date, holidays),
    })


def time_features(df: DataFrame, cfg) -> DataFrame:
    """Calendar and time-of-day features of a flight table: dow, weekend, holiday,
    departure hour, peak and red-eye flags."""
    df = calendar_features(df, cfg.holidays)
    df = df.withColumn("dep_hour", scheduled_hour())
    return df.withColumns(daypart_flags(F.col("dep_hour"), cfg.peak_hours, cfg.redeye_hours))


_OPS = {">": lambda c, v: c > v, "<": lambda c, v: c < v, ">=": lambda c, v: c >= v,
        "<=": lambda c, v: c <= v}


def threshold_flags(df: DataFrame, rules) -> DataFrame:
    """Add 0/1 flags ``name = measure <op> threshold``; a missing measure gives 0."""
    return df.withColumns({name: flag(_OPS[op](F.col(col), F.lit(v))) for name, col, op, v in rules})


def measure_flag(rule) -> Column:
    """Whether a flag's measure meets its threshold; null if the measure is missing or NaN."""
    _, measure, op, threshold = rule
    value = F.nanvl(F.col(measure), F.lit(None).cast("double"))
    return _OPS[op](value, F.lit(threshold))


def label_codes(code: Column, labels: Mapping[int, str]) -> Column:
    """Display label for a code, matched by key (null for an unknown code)."""
    pairs = []
    for k, v in sorted(labels.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def uniform_hash(seed: int, *cols: str) -> Column:
    """A seeded, partitioning-independent pseudo-uniform number in [0, 1) per row."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
