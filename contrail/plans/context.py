"""A study over one input folder: raw tables, model table and fitted models, built once.

Queries over the same folder in one session share the persisted model table
and the fitted models instead of rebuilding them.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from contrail.config import DEFAULT_CONFIG, MODEL_TABLE_COLUMNS, StudyConfig
from contrail.operators.cleaning import time_split
from contrail.plans.model_table import ModelTable, build_model_table
from contrail.session import materialize
from contrail.sources.readers import read_table, table_path, table_stamp


class DelayStudy:
    """Lazily built, memoised stages of the delay study over ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def flights(self) -> DataFrame:
        return self.table("flights")

    @cached_property
    def weather(self) -> DataFrame:
        return self.table("weather")

    @cached_property
    def built(self) -> ModelTable:
        return build_model_table(self.flights, self.weather, self.cfg, others=("tailnum",))

    @cached_property
    def with_aircraft(self) -> DataFrame:
        """The model table and each flight's ``tailnum``, written once to the shared checkpoint folder and read back.

        Writing it cuts the lineage (dedup, join, medians) that a lost executor
        would otherwise recompute, and later jobs get Parquet column pruning.
        """
        return materialize(self.built.table, "model_table")

    @cached_property
    def model_table(self) -> DataFrame:
        return self.with_aircraft.select(*MODEL_TABLE_COLUMNS)

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        return time_split(self.model_table, "month", self.cfg.train_months, self.cfg.test_months)

    @property
    def train(self) -> DataFrame:
        return self.split[0]

    @property
    def test(self) -> DataFrame:
        return self.split[1]

    @cached_property
    def fits(self):
        from contrail.regression.ols import fit_nested
        return fit_nested(self.train, self.cfg.models)


_STUDIES: dict[tuple, DelayStudy] = {}
_LOCK = threading.Lock()


def study_for(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DelayStudy:
    """The memoised study for this session, input folder, state of its files and configuration."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), cfg,
           table_stamp(spark, [table_path(data_dir, name) for name in ("flights", "weather")]))
    with _LOCK:
        st = _STUDIES.get(key)
        if st is None:
            st = _STUDIES[key] = DelayStudy(spark, data_dir, cfg)
        return st
