"""Predictive lifetime value on purchases drawn from the model's own process.

The customers and their purchases are made up for the test: each buys at a
gamma-distributed Poisson rate, stops for good after a repeat purchase with
a beta-distributed probability, and spends gamma-distributed amounts. The
model is fitted on the first part of the period and must forecast the
purchases and spend of the held-out rest.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from shopscope.plans.lifetime_value import fit_purchase_model, predictive_clv, purchase_summary

START = dt.date(2019, 1, 1)
CUTOFF_DAY = 269
LAST_DAY = 364
TRUE = {"r": 0.9, "alpha": 30.0, "a": 0.8, "b": 2.5}


def _simulate(customers: int, seed: int = 7):
    rng = np.random.default_rng(seed)
    rows = []
    for cid in range(customers):
        rate = rng.gamma(TRUE["r"], 1.0 / TRUE["alpha"])
        drop = rng.beta(TRUE["a"], TRUE["b"])
        scale = rng.gamma(4.0, 1.0 / 15.0)
        t = float(rng.integers(0, 120))
        first = True
        while t <= LAST_DAY:
            rows.append((cid, START + dt.timedelta(days=int(t)), float(round(rng.gamma(6.0, 1.0 / scale), 2))))
            if not first and rng.random() < drop:
                break
            first = False
            t += rng.exponential(1.0 / rate)
    return rows


def test_forecast_matches_held_out_purchases(spark):
    rows = _simulate(4000)
    lines = spark.createDataFrame(rows, "customer_id bigint, transaction_date date, invoice_value double")
    cutoff = START + dt.timedelta(days=CUTOFF_DAY)
    horizon = LAST_DAY - CUTOFF_DAY

    params = fit_purchase_model(purchase_summary(lines, cutoff))
    # Daily purchase days, not exact times, so the fit is close but not exact.
    assert 0.5 < params["r"] / TRUE["r"] < 2 and 0.5 < params["alpha"] / TRUE["alpha"] < 2

    forecast = predictive_clv(lines, horizon_days=horizon, calibration_end=cutoff)
    held_out = (
        lines.where(F.col("transaction_date") > F.lit(cutoff))
        .groupBy("customer_id")
        .agg(F.count_distinct("transaction_date").alias("actual"), F.sum("invoice_value").alias("actual_spend"))
    )
    joined = forecast.join(held_out, "customer_id", "left").fillna(0, ["actual", "actual_spend"])
    totals = joined.agg(
        F.sum("expected_purchases"), F.sum("actual"), F.sum("predicted_clv"), F.sum("actual_spend"), F.count(F.lit(1))
    ).first()
    assert totals[4] == lines.select("customer_id").distinct().count()
    assert forecast.where(F.col("predicted_clv").isNull()).count() == 0
    assert abs(totals[0] / totals[1] - 1) < 0.15
    assert abs(totals[2] / totals[3] - 1) < 0.2
    # Per customer, the forecast beats assuming every customer repeats its past rate.
    errors = joined.select(
        F.avg(F.abs(F.col("expected_purchases") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("repeat_purchases") / F.greatest(F.col("age_days"), F.lit(1)) * horizon - F.col("actual"))).alias(
            "naive"
        ),
    ).first()
    assert errors["model"] < errors["naive"]
    probs = joined.agg(F.min("prob_alive"), F.max("prob_alive")).first()
    assert 0 <= probs[0] <= probs[1] <= 1
