"""Learned models over the rate fact, fitted and scored with Spark aggregates.

Both models are small enough to express as grouped sums: a fit is one
aggregation over the training rows (combined map-side), and scoring is a join
of the per-pair parameters back onto the rows.  Each model's feature table is
checkpointed once, so the fact behind it is computed once.  Every feature of a row comes
from that row or earlier observations of its series, and every row dated on or
after the cutoff is held out of fitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.operators.series import series_order
from fxloom.operators.staging import SERIES

# Pseudo-observations that pull a sparse group's estimate toward its parent.
PRIOR_WEIGHT = 20.0
UP, DOWN = "strengthening", "weakening"


def _with_next_trend(fact: DataFrame) -> DataFrame:
    w = series_order()
    return fact.select(
        "rate_key", "rate_date", "base_currency", "target_currency", "daily_trend", "vs_30d_avg_label",
        F.lead("daily_trend").over(w).alias("next_trend"),
        F.lead("rate_date").over(w).alias("next_date"),
    ).where(F.col("next_trend").isin(UP, DOWN))


def trend_direction_model(fact: DataFrame, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Probability that a pair's next observation strengthens, from its current labels.

    The estimate for a (pair, trend label, position label) cell is its training
    frequency, shrunk toward the all-pair frequency of the same labels, which is
    shrunk toward the overall frequency.  Training rows are those whose next
    observation falls before ``cutoff``; every labelled row dated on or after
    ``cutoff`` is scored.
    """
    # The feature table is used three times (overall fit, per-pair fit,
    # scoring); it is written once to the session's checkpoint folder.
    rows = _with_next_trend(fact).withColumn("y", (F.col("next_trend") == UP).cast("double")).checkpoint()
    train = rows.where(F.col("next_date") < F.lit(cutoff))
    feats = ["daily_trend", "vs_30d_avg_label"]
    # The overall training frequency is one scalar; it reaches the Spark driver as such.
    totals = train.agg(F.sum("y").alias("k"), F.count(F.lit(1)).alias("n")).first()
    p0 = float(totals["k"]) / totals["n"] if totals["n"] else 0.5
    by_label = train.groupBy(*feats).agg(
        ((F.sum("y") + F.lit(PRIOR_WEIGHT * p0)) / (F.count(F.lit(1)) + F.lit(PRIOR_WEIGHT))).alias("p1")
    )
    by_pair = train.groupBy(*SERIES, *feats).agg(F.sum("y").alias("k2"), F.count(F.lit(1)).alias("n2"))
    scored = (
        rows.where(F.col("rate_date") >= F.lit(cutoff))
        .join(by_label, feats, "left")
        .join(by_pair, [*SERIES, *feats], "left")
        .withColumn("p1", F.coalesce(F.col("p1"), F.lit(p0)))
    )
    prob = (F.coalesce(F.col("k2"), F.lit(0.0)) + PRIOR_WEIGHT * F.col("p1")) / (
        F.coalesce(F.col("n2"), F.lit(0)) + PRIOR_WEIGHT)
    return scored.select(
        "rate_key", prob.alias("probability"),
        F.when(prob >= 0.5, F.lit(UP)).otherwise(F.lit(DOWN)).alias("predicted"),
    )


def rate_forecast(fact: DataFrame, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Next-observation forecast: the previous rate pulled toward its trailing mean.

    forecast = prev + beta * (mean7_prev - prev), where mean7_prev is the
    7-observation mean ending at the previous observation.  beta is fitted per
    pair by least squares on relative moves before ``cutoff``, shrunk toward
    the pooled fit and kept in [0, 1], so the forecast stays a positive blend
    of two past rates.
    """
    w = series_order()
    prev = F.col("prev_day_rate")
    rows = fact.select(
        "rate_key", "rate_date", "base_currency", "target_currency", "exchange_rate", "prev_day_rate",
        F.lag("rolling_7d_avg").over(w).alias("mean_prev"),
    ).where(prev.isNotNull() & (prev > 0))
    # The feature table is used three times (pooled fit, per-pair fit,
    # scoring); it is written once to the session's checkpoint folder.
    rows = rows.withColumn("x", (F.col("mean_prev") - prev) / prev).withColumn(
        "y", (F.col("exchange_rate") - prev) / prev).checkpoint()
    train = rows.where(F.col("rate_date") < F.lit(cutoff))
    # The pooled fit is two scalars; they reach the Spark driver as such.
    pooled = train.agg(
        F.sum(F.col("x") * F.col("y")).alias("gxy"), F.sum(F.col("x") * F.col("x")).alias("gxx"),
        F.count(F.lit(1)).alias("gn"),
    ).first()
    gxx, gxy, gn = float(pooled["gxx"] or 0.0), float(pooled["gxy"] or 0.0), int(pooled["gn"] or 0)
    beta_pooled = gxy / gxx if gxx > 0 else 0.0
    prior = PRIOR_WEIGHT * (gxx / gn if gn else 0.0)
    per_pair = train.groupBy(*SERIES).agg(
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    beta = F.coalesce(
        F.try_divide(F.coalesce(F.col("sxy"), F.lit(0.0)) + F.lit(prior * beta_pooled),
                     F.coalesce(F.col("sxx"), F.lit(0.0)) + F.lit(prior)),
        F.lit(0.0),
    )
    beta = F.least(F.greatest(beta, F.lit(0.0)), F.lit(1.0))
    return (
        rows.where(F.col("rate_date") >= F.lit(cutoff))
        .join(per_pair, SERIES, "left")
        .select("rate_key", (prev + beta * (F.col("mean_prev") - prev)).alias("forecast"))
    )
