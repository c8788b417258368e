"""Keep the model table current as flight records arrive, merging by row_id.

Two tables lie under the output location, both in one folder per month:

* ``flights``: every distinct kept flight with its weather, imputed and flagged.  ``imputed`` marks the
  measures that were missing, so that they can be filled anew when medians move;
* ``value_counts``: how often each weather value occurs per airport, month and hour, from which all medians
  follow.

Each batch drops the flights that are already stored, adds its value counts to those of the months that it
touches, and writes these months again.  Other months are written again only if a column median moves and
they hold values filled with it.  No median needs an earlier flight, and months without news aren't read.

A batch writes new month folders and then, as its last step, a new ``state`` that names the current folder of
each month.  Readers follow the state, so they see whole batches only, and a batch that was stopped halfway
or is delivered again changes nothing.  Folders that are no longer current are removed one batch later if the
same run wrote them; those of earlier runs stay.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.config import DEFAULT_CONFIG, MODEL_TABLE_COLUMNS, StudyConfig
from contrail.functions.features import threshold_flags
from contrail.operators.cleaning import trim_range
from contrail.operators.impute import impute_global_median, impute_group_median
from contrail.operators.joins import unique_dimension
from contrail.operators.medians import (counted_column_medians, counted_group_medians, merge_counts,
                                        one_row_per_group, value_counts)
from contrail.plans.model_table import FLIGHT_COLUMNS, kept_flights
from contrail.session import broadcast_if_small
from contrail.sources.sinks import latest_version, new_version, rebalanced, remove_own_version
from contrail.streaming.jobs import flight_stream


@dataclass
class LiveModelTable:
    """The model table under ``out``, as one run reads and extends it."""

    spark: SparkSession
    out: str
    cfg: StudyConfig = DEFAULT_CONFIG
    written: set[str] = field(default_factory=set)       # folders that this run wrote
    outdated: list[str] = field(default_factory=list)    # of these, the ones that the last batch replaced

    @property
    def measures(self) -> list[str]:
        return [c for c in self.cfg.measures if c in MODEL_TABLE_COLUMNS]

    def state(self) -> dict:
        """The current version of each month in both tables, and the column medians in use."""
        folder = latest_version(self.spark, f"{self.out}/state")
        if folder is None:
            return {"flights": {}, "value_counts": {}, "column_medians": None}
        return json.loads("".join(r["value"] for r in self.spark.read.text(folder).collect()))

    def read(self, table: str, versions: dict[str, str]) -> DataFrame:
        """The months of ``table`` that ``versions`` names."""
        root = f"{self.out}/{table}"
        return (self.spark.read.option("basePath", root)
                .parquet(*[f"{root}/version={v}/month={m}" for m, v in versions.items()]).drop("version"))

    def _write(self, rows: DataFrame, table: str, months: set[str], state: dict) -> None:
        """Write all rows of ``months`` as their new version and note it in ``state``."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        root = f"{self.out}/{table}"
        (rebalanced(rows, ["month"]).write.mode("errorifexists").partitionBy("month")
         .parquet(f"{root}/version={version}"))
        self.written |= {f"{root}/version={version}/month={m}" for m in months}
        state[table] |= dict.fromkeys(months, version)

    def _commit(self, before: dict, state: dict) -> None:
        """Make ``state`` current; remove what the batch before replaced, if this run wrote it."""
        old = [latest_version(self.spark, f"{self.out}/state")]
        folder = new_version(f"{self.out}/state")
        (self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
         .write.mode("errorifexists").text(folder))
        self.written.add(folder)
        for path in self.outdated:
            remove_own_version(self.spark, path)
        old += [f"{self.out}/{table}/version={v}/month={m}" for table in ("flights", "value_counts")
                for m, v in before[table].items() if state[table][m] != v]
        self.outdated = [path for path in old if path in self.written]
        self.written -= set(self.outdated)

    def merge(self, batch: DataFrame, weather: DataFrame) -> None:
        """Merge a batch of raw flight records.

        ``weather`` is the checked weather dimension, already marked for broadcast when its size allows.
        """
        cfg, measures, keys = self.cfg, self.measures, list(self.cfg.group_keys)
        before = self.state()
        state = json.loads(json.dumps(before))
        arrived = kept_flights(batch, cfg).cache()
        months = {str(r["month"]) for r in arrived.select("month").distinct().collect()}
        new = arrived
        stored = {m: v for m, v in before["flights"].items() if m in months}
        if stored:
            new = new.join(self.read("flights", stored).select(cfg.row_id), on=cfg.row_id, how="left_anti")
        weather = weather.select(*cfg.join_keys, *measures)
        new = new.join(weather, on=list(cfg.join_keys), how="left").select(*FLIGHT_COLUMNS, *measures).cache()
        touched = {str(r["month"]) for r in new.select("month").distinct().collect()}
        if touched:
            counts = value_counts(new, measures, keys)
            stored = {m: v for m, v in before["value_counts"].items() if m in touched}
            if stored:
                counts = merge_counts(counts, self.read("value_counts", stored))
            self._write(counts, "value_counts", touched, state)

            counts = self.read("value_counts", state["value_counts"])
            medians = counted_group_medians(counts, keys).cache()
            state["column_medians"] = counted_column_medians(counts, medians, measures)
            if state["column_medians"] != before["column_medians"]:
                open_groups = medians.filter(F.col("median").isNull())
                touched |= {str(r["month"]) for r in open_groups.select("month").distinct().collect()}
            stored = {m: v for m, v in before["flights"].items() if m in touched}
            rows = new.unionByName(self._unfilled(stored)) if stored else new
            self._write(self._filled(rows, medians, state["column_medians"]), "flights", touched, state)
            medians.unpersist()
            self._commit(before, state)
        new.unpersist()
        arrived.unpersist()

    def _filled(self, rows: DataFrame, medians: DataFrame, column_medians: dict) -> DataFrame:
        cfg, measures = self.cfg, self.measures
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in measures]))
        rows = impute_group_median(rows.withColumn("imputed", missing), measures, cfg.group_keys,
                                   medians=one_row_per_group(medians, measures, cfg.group_keys))
        rows = threshold_flags(impute_global_median(rows, measures, column_medians), cfg.flags)
        return rows.select(*MODEL_TABLE_COLUMNS, "imputed")

    def _unfilled(self, versions: dict[str, str]) -> DataFrame:
        """Stored flights with their measures as they were observed."""
        observed = [F.when(~F.array_contains("imputed", c), F.col(c)).alias(c) for c in self.measures]
        return self.read("flights", versions).select(*FLIGHT_COLUMNS, *observed)


def upsert_query(spark: SparkSession, source: str, weather: DataFrame, out: str, checkpoint: str,
                 cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the streaming upsert of flight records from ``source`` into ``out``."""
    dim, n = unique_dimension(weather, cfg.join_keys)
    dim = broadcast_if_small(dim.select(*cfg.join_keys, *cfg.measures), n)
    table = LiveModelTable(spark, out.rstrip("/"), cfg)

    def each(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, dim)

    w = (flight_stream(spark, source, files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(each))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_model_table(spark: SparkSession, out: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The model table as of the last whole batch."""
    table = LiveModelTable(spark, out.rstrip("/"), cfg)
    rows = table.read("flights", table.state()["flights"])
    return trim_range(rows, cfg.target, cfg.trim_low, cfg.trim_high).select(*MODEL_TABLE_COLUMNS)
