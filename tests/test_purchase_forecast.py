"""The purchase forecast stays within its error bounds on dates it has not seen, and never looks ahead."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from shopscope.operators.materialize import materialize
from shopscope.plans.purchase_forecast import forecast_purchases
from shopscope.plans.sales import ENRICHED_SALES_SQL, enriched_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return materialize(enriched_lines(spark, os.path.join(data_root, "sf0.1")))


def _errors(forecast):
    row = forecast.agg(
        F.sum(F.abs(F.col("forecast_days") - F.col("actual_days"))) / F.sum("actual_days"),
        F.sum(F.abs(F.col("forecast_spend") - F.col("actual_spend"))) / F.sum("actual_spend"),
        F.sum("forecast_days") / F.sum("actual_days"),
    ).first()
    return [float(x) for x in row]


@pytest.mark.parametrize("cutoff", [None, dt.date(2019, 11, 15), dt.date(2019, 10, 1)])
def test_errors_on_several_dates(lines, cutoff):
    days, spend, total = _errors(forecast_purchases(lines, cutoff))
    assert days < 0.85 and spend < 0.6 and 0.75 < total < 1.25


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_actual_columns(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, rows = duckdb_rows(
        f"""WITH l AS (SELECT * FROM ({ENRICHED_SALES_SQL}) WHERE transaction_date IS NOT NULL),
                 c AS (SELECT MAX(transaction_date) - 90 AS cutoff FROM l)
            SELECT customer_id, COUNT(DISTINCT transaction_date) FILTER (transaction_date <= cutoff) AS past,
                   COUNT(DISTINCT transaction_date) FILTER (transaction_date > cutoff),
                   COALESCE(SUM(invoice_value) FILTER (transaction_date > cutoff), 0)
            FROM l, c GROUP BY customer_id HAVING past > 0""",
        data_dir,
    )
    got = forecast_purchases(enriched_lines(spark, data_dir)).collect()
    assert sorted((r.customer_id, r.past_days, r.actual_days, r.actual_spend) for r in got) == sorted(rows)
    assert all(0 <= r.forecast_days <= 90 and r.forecast_spend is not None for r in got)


def test_later_lines_do_not_change_the_forecast(spark, data_root):
    known = enriched_lines(spark, os.path.join(data_root, "sf0.01"))
    latest = known.agg(F.max("transaction_date")).first()[0]
    changed = known.where((F.col("transaction_date") <= F.lit(latest - dt.timedelta(90))) | (F.col("transaction_date") == F.lit(latest)))
    forecasts = [{r.customer_id: (round(r.forecast_days, 9), round(r.forecast_spend, 4)) for r in forecast_purchases(x).collect()} for x in (known, changed)]
    assert forecasts[0] == forecasts[1]


def test_short_history_and_no_lines(spark):
    schema = "customer_id long, transaction_date date, invoice_value decimal(18,2)"
    day = dt.date(2020, 1, 1)
    # Made-up lines: one customer known before the last 90 days, without a price.
    rows = [(1, day, None), (1, day, None), (2, day + dt.timedelta(90), None), (1, None, None)]
    got = forecast_purchases(spark.createDataFrame(rows, schema)).collect()
    assert [(r.customer_id, r.past_days, r.actual_days, r.forecast_spend) for r in got] == [(1, 1, 0, 0.0)]
    assert forecast_purchases(spark.createDataFrame([], schema)).count() == 0
