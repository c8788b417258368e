"""Jobs that forecast held-out flights, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, FE_MODEL
from contrail.plans.context import study_for
from contrail.regression.boosted import fit_boosted, predict_boosted
from contrail.regression.design import known_levels, linear_predictor
from contrail.regression.logistic import fit_logistic
from contrail.regression.ols import profile
from contrail.regression.scoring import gain_test

CFG = DEFAULT_CONFIG
Y = CFG.target
SEVERE = 60.0       # minutes


def nonlinear_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out delays predicted by boosted trees over the full model's inputs."""
    st = study_for(spark, data_dir)
    scored = predict_boosted(fit_boosted(st.train, FE_MODEL, CFG.seed), st.test, FE_MODEL, ["row_id", Y])
    return scored.select("row_id", Y, F.col("predicted").alias("predicted_delay"))


def holdout_gain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether weather, and then fixed effects, improve held-out predictions beyond chance."""
    st = study_for(spark, data_dir)
    return gain_test(st.test, st.fits, [("wx", "base"), ("fe", "wx")], ["year", "month", "day"], Y)


def severe_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out flight's chance of arriving more than an hour late."""
    st = study_for(spark, data_dir)
    fit = st.fits["fe"]
    severe = F.col(Y) > SEVERE
    share = st.train.agg(F.avg(severe.cast("double"))).first()[0]
    if share in (0.0, 1.0):
        chance = F.lit(share)
    else:
        beta = fit_logistic(st.train.withColumn("severe", severe), fit.design, "severe", profile(st.train, fit.design, Y))
        chance = 1 / (1 + F.exp(-linear_predictor(fit.design, beta)))
    known = known_levels({c: fit.levels[c] for c in ("carrier", "origin")})
    return st.test.select("row_id", severe.alias("severe"), F.when(known, chance).alias("probability"))
