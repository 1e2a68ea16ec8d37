"""Predictive customer lifetime value: BG/NBD repeat purchases and Gamma-Gamma spend.

Each customer is summarised by its purchase days up to the end of the
calibration period: x repeat purchase days, t_x days from the first to the
last purchase, T days from the first purchase to the end, and m the mean
spend of its repeat days. The BG/NBD model (Fader, Hardie and Lee, 2005)
takes purchases as Poisson with a gamma-distributed rate, ending after any
repeat purchase with a beta-distributed probability; the Gamma-Gamma model
takes the spend per purchase as gamma with a gamma-distributed scale.

Both are fitted by maximum likelihood. Each step of the optimizer is one
pass in which every task sums the log-likelihood of its rows with numpy over
Arrow batches. The BG/NBD terms depend only on (x, t_x, T), so customers are
first grouped into one weighted row per distinct triple, whose number is
bounded by the calendar, not by the customer count. Only the parameters and
the sums move between the driver and the cluster. Forecasts are computed per triple and
joined back to the customers.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.special import log_gamma
from shopscope.operators.fitting import batch_objective, minimize
from shopscope.operators.joins import one_row
from shopscope.operators.materialize import materialize
from shopscope.plans.sales import enriched_lines

HORIZON_DAYS = 90
# Longest series a forecast may sum; one that needs more terms raises an error.
MAX_TERMS = 200_000
_KEY = ["x", "t_x", "T"]


def purchase_summary(lines: DataFrame, calibration_end: dt.date | None = None) -> DataFrame:
    """Per customer: x, t_x, T (days), repeat-day mean spend m, up to calibration_end.

    Without calibration_end the period ends on the latest purchase date.
    Undated lines are left out; a day whose lines are all unpriced still
    counts as a purchase but adds no spend.
    """
    dated = lines.where(F.col("transaction_date").isNotNull())
    if calibration_end is not None:
        dated = dated.where(F.col("transaction_date") <= F.lit(calibration_end))
        end = dated.sparkSession.range(1).select(F.lit(calibration_end).alias("_end"))
    else:
        end = dated.agg(F.max("transaction_date").alias("_end"))
    days = dated.groupBy("customer_id", "transaction_date").agg(F.sum("invoice_value").cast("double").alias("spend"))
    per_customer = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
        F.sum("spend").alias("_spend"),
        F.count("spend").alias("_priced_days"),
        F.min_by("spend", "transaction_date").alias("_first_spend"),
    )
    repeat_days = F.col("_priced_days") - F.when(F.col("_first_spend").isNotNull(), 1).otherwise(0)
    repeat_spend = F.col("_spend") - F.coalesce(F.col("_first_spend"), F.lit(0.0))
    return per_customer.crossJoin(one_row(end)).select(
        "customer_id",
        (F.col("_days") - 1).cast("long").alias("x"),
        F.datediff("_last", "_first").cast("long").alias("t_x"),
        F.datediff("_end", "_first").cast("long").alias("T"),
        F.when((F.col("_days") > 1) & (repeat_days > 0), repeat_spend / repeat_days).alias("m"),
    )


def _bgnbd_log_likelihood(params, cols) -> np.ndarray:
    r, alpha, a, b = np.exp(params)
    x, t_x, big_t, n = cols["x"], cols["t_x"], cols["T"], cols["n"]
    head = (
        log_gamma(r + x)
        - math.lgamma(r)
        + r * math.log(alpha)
        + math.lgamma(a + b)
        + log_gamma(b + x)
        - math.lgamma(b)
        - log_gamma(a + b + x)
    )
    alive = -(r + x) * np.log(alpha + big_t)
    ended = np.where(x > 0, math.log(a) - np.log(np.maximum(b + x - 1.0, 1e-300)) - (r + x) * np.log(alpha + t_x), -np.inf)
    return n * (head + np.logaddexp(alive, ended))


def _gamma_gamma_log_likelihood(params, cols) -> np.ndarray:
    p, q, gamma = np.exp(params)
    x, m = cols["x"], cols["m"]
    px = p * x
    return (
        log_gamma(px + q)
        - log_gamma(px)
        - math.lgamma(q)
        + q * math.log(gamma)
        + (px - 1.0) * np.log(m)
        + px * np.log(x)
        - (px + q) * np.log(gamma + m * x)
    )


def _fit(data: DataFrame, columns: list[str], weight: str | None, log_likelihood, start) -> np.ndarray:
    total = data.agg(F.sum(F.col(weight)) if weight else F.count(F.lit(1))).first()[0]
    if not total:
        raise ValueError("no customers to fit the model to")
    value = batch_objective(data, columns, lambda theta, cols: -log_likelihood(theta, cols) / float(total))
    return np.exp(minimize(value, np.log(start)))


def fit_purchase_model(summary: DataFrame) -> dict:
    """BG/NBD parameters r, alpha, a, b fitted over the distinct (x, t_x, T) rows."""
    triples = materialize(summary.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n")))
    mean_t = triples.agg((F.sum(F.col("T") * F.col("n")) / F.sum("n")).alias("t")).first()[0] or 1.0
    r, alpha, a, b = _fit(triples, [*_KEY, "n"], "n", _bgnbd_log_likelihood, [1.0, max(mean_t, 1.0), 1.0, 1.0])
    return {"r": float(r), "alpha": float(alpha), "a": float(a), "b": float(b)}


def fit_spend_model(summary: DataFrame) -> dict:
    """Gamma-Gamma parameters p, q, gamma fitted over repeat buyers with positive spend."""
    repeat = materialize(summary.where((F.col("x") > 0) & (F.col("m") > 0)).select("x", "m"))
    mean_m = repeat.agg(F.avg("m")).first()[0] or 1.0
    p, q, gamma = _fit(repeat, ["x", "m"], None, _gamma_gamma_log_likelihood, [2.0, 3.0, max(mean_m, 1e-6)])
    return {"p": float(p), "q": float(q), "gamma": float(gamma)}


def _log_hyp2f1(a: Column, b: Column, c: Column, z: Column) -> Column:
    """ln 2F1(a, b; c; z) for 0 <= z < 1 by its power series, summed in log space.

    The number of terms covers the rise of the terms to their peak and a tail
    decaying at least as fast as z^j until it is below 1e-17 of the sum. A
    series that needs more than MAX_TERMS terms raises an error.
    """
    qa = F.lit(1.0) - z
    qb = c + F.lit(1.0) - z * (a + b)
    qc = c - z * a * b
    peak = F.greatest(F.lit(0.0), (-qb + F.sqrt(F.greatest(F.lit(0.0), qb * qb - F.lit(4.0) * qa * qc))) / (F.lit(2.0) * qa))
    needed = F.ceil(peak + F.lit(10.0) * F.sqrt(peak + F.lit(1.0)) - F.lit(40.0) / F.log(z) + F.lit(10.0))
    too_long = F.raise_error(F.lit("the purchase forecast needs more terms than MAX_TERMS"))
    terms = F.when(needed <= MAX_TERMS, needed).otherwise(too_long).cast("int")

    def step(acc, j):
        jd = j.cast("double")
        lt = acc["lt"] + F.log(a + jd) + F.log(b + jd) - F.log(c + jd) - F.log(jd + F.lit(1.0)) + F.log(z)
        bigger = lt > acc["mx"]
        return F.struct(
            lt.alias("lt"),
            F.when(bigger, lt).otherwise(acc["mx"]).alias("mx"),
            F.when(bigger, acc["s"] * F.exp(acc["mx"] - lt) + F.lit(1.0)).otherwise(acc["s"] + F.exp(lt - acc["mx"])).alias(
                "s"
            ),
        )

    start = F.struct(F.lit(0.0).alias("lt"), F.lit(0.0).alias("mx"), F.lit(1.0).alias("s"))
    summed = F.aggregate(F.sequence(F.lit(0), terms - F.lit(1)), start, step)
    return F.when(z <= 0, F.lit(0.0)).otherwise(summed["mx"] + F.log(summed["s"]))


def expected_purchases(params: dict, horizon: float) -> tuple[Column, Column]:
    """(probability alive, expected purchases in the next `horizon` days) from x, t_x, T."""
    r, alpha, a, b = (params[k] for k in ("r", "alpha", "a", "b"))
    x, t_x, big_t = (F.col(c).cast("double") for c in _KEY)
    lit = F.lit
    odds = F.when(
        x > 0, lit(a) / (lit(b) + x - lit(1.0)) * F.exp((lit(r) + x) * (F.log(lit(alpha) + big_t) - F.log(lit(alpha) + t_x)))
    ).otherwise(lit(0.0))
    alive = lit(1.0) / (lit(1.0) + odds)
    upper = lit(r) + x
    z = lit(horizon) / (lit(alpha + horizon) + big_t)
    log_tail = upper * F.log(lit(1.0) - z) + _log_hyp2f1(upper, lit(b) + x, lit(a + b - 1.0) + x, z)
    purchases = (lit(a + b - 1.0) + x) / lit(a - 1.0) * (lit(1.0) - F.exp(log_tail)) / (lit(1.0) + odds)
    return alive, purchases


def expected_spend(params: dict) -> Column:
    """Expected spend per purchase: the customer's posterior mean, or the population mean."""
    p, q, gamma = (params[k] for k in ("p", "q", "gamma"))
    x, m = F.col("x").cast("double"), F.col("m")
    population = p * gamma / (q - 1.0)
    own = F.lit(p) * (F.lit(gamma) + x * m) / (F.lit(p) * x + F.lit(q - 1.0))
    return F.when((x > 0) & (m > 0), own).otherwise(F.lit(population))


def predictive_clv(
    lines: DataFrame, horizon_days: int = HORIZON_DAYS, calibration_end: dt.date | None = None
) -> DataFrame:
    """Per customer: summary, probability alive, expected purchases, spend and value over the horizon.

    The value is the expected number of purchase days in the next
    `horizon_days` times the expected spend per purchase day, undiscounted.
    """
    summary = materialize(purchase_summary(lines, calibration_end))
    purchases = fit_purchase_model(summary)
    spend = fit_spend_model(summary)
    alive, expected = expected_purchases(purchases, float(horizon_days))
    per_triple = summary.select(*_KEY).distinct().select(
        *_KEY, alive.alias("prob_alive"), expected.alias("expected_purchases")
    )
    per_spend = expected_spend(spend)
    forecast = summary.join(per_triple, _KEY, "left").select(
        "customer_id",
        F.col("x").alias("repeat_purchases"),
        F.col("t_x").alias("recency_days"),
        F.col("T").alias("age_days"),
        F.col("m").alias("avg_repeat_spend"),
        "prob_alive",
        "expected_purchases",
        per_spend.alias("expected_spend_per_purchase"),
        (F.col("expected_purchases") * per_spend).alias("predicted_clv"),
    )
    # Customers with no dated purchase have no history to forecast from; they
    # are kept, with null forecasts.
    customers = lines.select("customer_id").distinct()
    return customers.join(forecast, "customer_id", "left")


def predictive_clv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictive_clv(enriched_lines(spark, data_dir))
