"""A linear model saved as two tables: its terms with their estimates, and a fill value for each measure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.regression.design import Design, Term, known_levels, linear_predictor
from contrail.regression.ols import OlsFit
from contrail.sources.sinks import read_latest, write_table

TERMS = "position int, term string, kind string, source string, level string, estimate double"


@dataclass(frozen=True)
class SavedModel:
    design: Design
    estimates: tuple[float, ...]
    levels: dict[str, list[str]]            # every level of the training rows, as text
    fills: dict[str, float | None]

    def predict(self, df: DataFrame, strict: Sequence[str], name: str = "predicted_delay") -> DataFrame:
        """``df`` with a prediction, null where a column of ``strict`` has a level that training lacked."""
        known = known_levels({c: self.levels[c] for c in strict})
        return df.withColumn(name, F.when(known, linear_predictor(self.design, np.array(self.estimates))))

    def fill(self, df: DataFrame, counter: str = "n_filled") -> DataFrame:
        """``df`` with missing measures replaced by the saved values, and how many were."""
        missing = F.lit(0)
        for c, value in self.fills.items():
            missing = missing + (F.col(c).isNull() & F.lit(value is not None)).cast("int")
        return df.withColumns({counter: missing, **{c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in self.fills.items()}})


def save_model(spark: SparkSession, fit: OlsFit, fills: Mapping[str, float | None], path: str) -> None:
    """Write the model to ``path``; a level without a coefficient of its own, the baseline, is kept with 0."""
    rows = [(i, t.name, t.kind, t.source, t.level_text, float(b)) for i, (t, b) in enumerate(zip(fit.design.terms, fit.beta))]
    rows += [(len(rows), f"{c}[{levels[0]}]", "baseline", c, str(levels[0]), 0.0) for c, levels in fit.levels.items() if levels]
    write_table(spark.createDataFrame(rows, TERMS), f"{path}/terms")
    write_table(spark.createDataFrame(list(fills.items()), "measure string, value double"), f"{path}/fills")


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """The model last written to ``path``."""
    terms, estimates, levels = [], [], {}
    for r in read_latest(spark, f"{path}/terms").orderBy("position").collect():      # one row for each term
        if r["level"] is not None:
            levels.setdefault(r["source"], []).append(r["level"])
        if r["kind"] != "baseline":
            terms.append(Term(r["term"], r["kind"], r["source"], r["level"]))
            estimates.append(r["estimate"])
    fills = {r["measure"]: r["value"] for r in read_latest(spark, f"{path}/fills").collect()}
    return SavedModel(Design(tuple(terms)), tuple(estimates), levels, fills)
