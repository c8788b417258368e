"""Boosted regression trees over a linear model's inputs, for effects that bend or depend on each other."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import ModelSpec
from contrail.session import materialize

# Chosen by the error on months 9 and 10 after training on months 1 to 8.
TREES, DEPTH, STEP = 30, 3, 0.2
SMALLEST_LEAF = 0.002      # share of the training rows; smaller leaves follow single extreme delays


def _inputs(df: DataFrame, spec: ModelSpec, *others: str | Column) -> DataFrame:
    """The model's columns; categories as text, and 0 for a measure that the whole table lacks."""
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in spec.numeric]
    return df.select(*others, *numbers, *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in spec.categorical])


def equal_inputs(train: DataFrame, spec: ModelSpec) -> DataFrame:
    """One row for all training rows with equal inputs: their mean outcome, and their number ``n_equal``.

    Squared errors around such means differ from those of the rows by a constant, so that splits gain the same.
    """
    rows = _inputs(train.where(F.col(spec.target).isNotNull()), spec, spec.target).groupBy(*spec.numeric, *spec.categorical)
    return rows.agg(F.avg(spec.target).alias(spec.target), F.count(F.lit(1)).cast("double").alias("n_equal"))


def fit_boosted(train: DataFrame, spec: ModelSpec, seed: int = 42) -> PipelineModel:
    """Fit trees to all training rows; every split is chosen from histograms that tasks add up.

    A category that the training rows lack is one of its own to the trees, so that it can be scored.
    """
    data = materialize(equal_inputs(train, spec), "equal-inputs")
    levels = data.agg(*[F.count_distinct(c).alias(c) for c in spec.categorical]).first() if spec.categorical else []
    codes = [f"{c}_code" for c in spec.categorical]
    trees = GBTRegressor(featuresCol="inputs", labelCol=spec.target, weightCol="n_equal", predictionCol="predicted", maxIter=TREES, maxDepth=DEPTH,
                         stepSize=STEP, minWeightFractionPerNode=SMALLEST_LEAF, maxBins=max(64, *[n + 1 for n in levels]), seed=seed)
    return Pipeline(stages=[
        StringIndexer(inputCols=list(spec.categorical), outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[*spec.numeric, *codes], outputCol="inputs"), trees]).fit(data)


def predict_boosted(model: PipelineModel, df: DataFrame, spec: ModelSpec, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with its prediction (``predicted``), which is never null."""
    return model.transform(_inputs(df, spec, F.struct(*keep).alias("kept"))).select("kept.*", "predicted")
