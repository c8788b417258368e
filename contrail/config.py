"""Study settings: column names, thresholds, calendars and model specifications.

Operators take these as parameters; the defaults describe the flight-delay study.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The nine hourly weather measures carried into the model table and imputed.
WEATHER_MEASURES = (
    "temp", "dewp", "humid", "wind_dir", "wind_speed", "wind_gust", "precip", "pressure", "visib",
)

# US federal holidays of 2013 used by the holiday flag.
HOLIDAYS_2013 = (
    "2013-01-01",  # New Year's Day
    "2013-01-21",  # Martin Luther King Jr. Day
    "2013-02-18",  # Presidents' Day
    "2013-05-27",  # Memorial Day
    "2013-07-04",  # Independence Day
    "2013-09-02",  # Labor Day
    "2013-10-14",  # Columbus Day
    "2013-11-11",  # Veterans Day
    "2013-11-28",  # Thanksgiving Day
    "2013-12-25",  # Christmas Day
)

# Scheduled departure hours counted as peak (morning and evening banks) and red-eye.
PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)
REDEYE_HOURS = (0, 5)  # inclusive range

# Display labels for coded dimensions.
WEEKDAY_LABELS = {0: "Monday", 1: "Tuesday", 2: "Wednesday", 3: "Thursday",
                  4: "Friday", 5: "Saturday", 6: "Sunday"}
MONTH_LABELS = {1: "January", 2: "February", 3: "March", 4: "April", 5: "May", 6: "June",
                7: "July", 8: "August", 9: "September", 10: "October", 11: "November",
                12: "December"}
PEAK_LABELS = {0: "Off-peak", 1: "Peak"}

# Weather flags: name -> (measure, comparison, threshold).
WEATHER_FLAGS = (
    ("is_precip", "precip", ">", 0.0),
    ("low_vis", "visib", "<", 3.0),
    ("high_wind", "wind_speed", ">=", 15.0),
)

# Columns of the model table, in order.
MODEL_TABLE_COLUMNS = (
    "row_id", "year", "month", "day", "origin", "dest", "carrier", "flight", "distance",
    "time_hour", "arr_delay", "dep_hour", "is_peak", "is_redeye", "is_weekend", "is_holiday",
    "dow", "temp", "dewp", "humid", "wind_speed", "wind_gust", "precip", "pressure", "visib",
    "is_precip", "low_vis", "high_wind",
)

# Columns of the CSV deliverable, in order (no row_id, no flight, month once).
EXPORT_COLUMNS = (
    "year", "month", "day", "origin", "dest", "carrier", "distance", "time_hour", "arr_delay",
    "dep_hour", "is_peak", "is_redeye", "is_weekend", "is_holiday", "dow", "temp", "dewp",
    "humid", "wind_speed", "wind_gust", "precip", "pressure", "visib", "is_precip", "low_vis",
    "high_wind",
)


@dataclass(frozen=True)
class ModelSpec:
    """A linear model: outcome, numeric terms and categorical (dummy-coded) terms.

    Categorical levels are taken from the training rows; the first level in
    ascending byte order is the baseline and gets no column.
    """

    name: str
    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()


BASE_TERMS = ("dep_hour", "is_peak", "is_redeye", "is_weekend", "is_holiday", "month")
WEATHER_TERMS = ("temp", "dewp", "humid", "wind_speed", "wind_gust", "precip", "pressure",
                 "visib", "is_precip", "low_vis", "high_wind")

BASE_MODEL = ModelSpec("base", "arr_delay", BASE_TERMS, ("dow",))
WX_MODEL = ModelSpec("wx", "arr_delay", BASE_TERMS + WEATHER_TERMS, ("dow",))
FE_MODEL = ModelSpec("fe", "arr_delay", BASE_TERMS + WEATHER_TERMS, ("dow", "carrier", "origin"))

# What the fixed-effects model's terms stand for, by the columns that they come from.
FACTORS = {
    "time_of_day": ("dep_hour", "is_peak", "is_redeye"),
    "calendar": ("is_weekend", "is_holiday", "month", "dow"),
    "weather": WEATHER_TERMS,
    "carrier": ("carrier",),
    "origin": ("origin",),
}

# Headline effects reported from the fixed-effects model.
KEY_EFFECT_TERMS = ("is_peak", "is_precip", "low_vis", "high_wind", "is_weekend", "is_holiday",
                    "temp", "wind_speed")


@dataclass(frozen=True)
class StudyConfig:
    """Everything the delay study needs to know about its inputs."""

    target: str = "arr_delay"
    row_id: str = "row_id"
    join_keys: tuple[str, ...] = ("origin", "time_hour")
    group_keys: tuple[str, ...] = ("origin", "month", "dep_hour")
    measures: tuple[str, ...] = WEATHER_MEASURES
    holidays: tuple[dt.date, ...] = field(
        default_factory=lambda: tuple(dt.date.fromisoformat(d) for d in HOLIDAYS_2013))
    peak_hours: tuple[int, ...] = PEAK_HOURS
    redeye_hours: tuple[int, int] = REDEYE_HOURS
    trim_low: float = -120.0
    trim_high: float = 600.0
    train_months: tuple[int, int] = (1, 10)
    test_months: tuple[int, int] = (11, 12)
    flags: tuple[tuple[str, str, str, float], ...] = WEATHER_FLAGS
    models: tuple[ModelSpec, ...] = (BASE_MODEL, WX_MODEL, FE_MODEL)
    seed: int = 42

    @property
    def flag_names(self) -> tuple[str, ...]:
        return tuple(f[0] for f in self.flags)

    def model(self, name: str) -> ModelSpec:
        for spec in self.models:
            if spec.name == name:
                return spec
        raise KeyError(name)


DEFAULT_CONFIG = StudyConfig()
