"""contrail: a PySpark library for explaining flight arrival delay.

The library turns a raw flight feed and an hourly weather feed into a cleaned,
weather-enriched model table, summarises delay by time of day, calendar and
weather, fits nested least-squares delay models with heteroskedasticity-robust
(HC3) standard errors as distributed aggregations, and scores them on held-out
months.  Every operator is a function from DataFrames to DataFrames; only small
summaries (p x p matrices, a handful of scalars) ever reach the Spark driver.
"""

from contrail.config import StudyConfig, DEFAULT_CONFIG

__all__ = ["StudyConfig", "DEFAULT_CONFIG"]
