"""What a fitted model owes to each group of its terms, and how sure its effects are when rows aren't independent."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.regression.inference import Z_95
from contrail.regression.linalg import pack_upper, solve_min_norm, unpack_upper
from contrail.regression.ols import OlsFit
from contrail.session import ship_library


def r_squared(fit: OlsFit, terms: Sequence[int]) -> float:
    """The share of variance that the model explains with only these of its terms.

    Least squares needs no more than the cross products of its columns, and those of fewer columns are part
    of the fitted model's, so the rows aren't read again.
    """
    terms = list(terms)
    products = fit.gram[np.ix_(terms, terms)]
    with_outcome = fit.gram[terms, -1]
    explained = with_outcome @ solve_min_norm(products, with_outcome, np.eye(len(terms))).gamma
    return float(1.0 - (fit.gram[-1, -1] - explained) / fit.sst)


def explained_shares(spark: SparkSession, fit: OlsFit, factors: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per factor, the variance it explains alone (``r2_alone``) and what the model loses without it (``r2_beyond``).

    A factor is a set of source columns.  One without terms in the model explains 0; with a constant outcome
    both shares are null.
    """
    everything = range(len(fit.design.terms))
    rows = []
    for factor, sources in factors.items():
        own = [i for i in everything if fit.design.terms[i].source in sources]
        if not fit.sst > 0:
            rows.append((factor, None, None))
        elif not own:
            rows.append((factor, 0.0, 0.0))
        else:
            others = [i for i in everything if i not in own]
            intercept = [i for i in others if fit.design.terms[i].kind == "intercept"]
            rows.append((factor, r_squared(fit, intercept + own), r_squared(fit, everything) - r_squared(fit, others)))
    return spark.createDataFrame(rows, "factor string, r2_alone double, r2_beyond double")


def cluster_scores(data: DataFrame, fit: OlsFit, target: str, cluster: Sequence[str]) -> DataFrame:
    """Per cluster the sum of each term times the residual, in the fit's scaled coordinates: ``s0``, ``s1``, ...

    Tasks add up their own rows of a cluster first, so a large cluster is never gathered.
    """
    ship_library(data.sparkSession)
    design, scaling, gamma, ybar = fit.design, fit.scaling, fit.solution.gamma, fit.ybar
    names = [f"s{i}" for i in range(len(design.terms))]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            z = design.matrix(batch) @ scaling
            residual = batch[target].to_numpy(np.float64) - ybar - z @ gamma
            scores = pd.DataFrame(z * residual[:, None], columns=names)
            yield scores.groupby(batch["cluster"].to_numpy(), sort=False).sum().rename_axis("cluster").reset_index()

    # Clusters are told apart by their values as text, with a mark between that separates them.
    key = F.to_json(F.array(*[F.col(c).cast("string") for c in cluster]))
    rows = data.select(target, *design.sources, key.alias("cluster")).dropna()
    parts = rows.mapInPandas(add_up, "cluster string, " + ", ".join(f"{n} double" for n in names))
    return parts.groupBy("cluster").agg(*[F.sum(n).alias(n) for n in names])


def clustered_covariance(data: DataFrame, fit: OlsFit, target: str, cluster: Sequence[str]) -> np.ndarray | None:
    """Covariance of the coefficients when rows that agree in the ``cluster`` columns may share disturbances.

    The scores of each cluster are multiplied with themselves in tasks; one matrix of the model's size
    reaches the driver.  None with a single cluster or without degrees of freedom.
    """
    width = len(fit.design.terms)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, clusters = np.zeros((width, width)), 0
        for batch in batches:
            scores = batch.to_numpy(np.float64)
            total += scores.T @ scores
            clusters += len(scores)
        values = np.append(pack_upper(total), clusters)
        yield pd.DataFrame({"i": np.arange(len(values), dtype=np.int32), "v": values})

    scores = cluster_scores(data, fit, target, cluster).drop("cluster")
    sums = scores.mapInPandas(multiply, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    values = sums.sort_values("i")["v"].to_numpy()
    clusters = round(values[-1])
    if clusters < 2 or fit.n <= fit.rank:
        return None
    spread = fit.solution.r @ fit.solution.pinv_z
    correction = clusters / (clusters - 1) * (fit.n - 1) / (fit.n - fit.rank)
    return correction * spread @ unpack_upper(values[:-1], width) @ spread.T


def effects_with_covariance(spark: SparkSession, fit: OlsFit, covariance: np.ndarray | None) -> DataFrame:
    """Each term's estimate with the standard error and 95% interval that a covariance matrix gives it."""
    rows = []
    for i, term in enumerate(fit.design.names):
        estimate = float(fit.beta[i])
        if covariance is None:
            rows.append((term, estimate, None, None, None, None))
            continue
        error = float(np.sqrt(max(covariance[i, i], 0.0)))
        low, high = estimate - Z_95 * error, estimate + Z_95 * error
        rows.append((term, estimate, error, low, high, low * high > 0))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, ci_low double, ci_high double, significant boolean")
