"""The demand forecast adds up, beats the last period, and never looks ahead."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize
from shopscope.plans.conformed import conform_sales
from shopscope.plans.demand import demand_forecast, demand_forecast_job
from shopscope.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_forecast_beats_the_previous_period(spark, data_root, folder):
    rows = materialize(demand_forecast_job(spark, os.path.join(data_root, folder)))
    tested = rows.where("level = 'product' and actual_units is not null")
    ours, naive, sold = tested.agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))), F.sum(F.abs(F.col("previous_units") - F.col("actual_units"))), F.sum("actual_units")
    ).first()
    assert sold > 300_000 and ours < 0.85 * naive
    assert rows.where("forecast_units is null or forecast_units < 0").isEmpty()


def test_sums_and_units(spark, data_root):
    lines = materialize(conform_sales(load_tables(spark, os.path.join(data_root, "sf0.001")))[0].where("transaction_date is not null and quantity > 0"))
    got = demand_forecast(lines).toPandas()
    sold = lines.select("product_category", "product_sku", "transaction_date", "quantity").toPandas()
    latest, period = sold.transaction_date.max(), dt.timedelta(28)
    assert sorted(set(got.origin)) == [latest - i * period for i in (3, 2, 1, 0)]
    for origin, part in got.groupby("origin"):
        known = sold[sold.transaction_date <= origin]
        products = part[part.level == "product"].set_index(["product_category", "product_sku"])
        assert set(products.index) == set(zip(known.product_category, known.product_sku)) and products.index.is_unique
        for column, low in (("previous_units", origin - period), ("actual_units", origin)):
            if column == "actual_units" and origin == latest:
                assert part.actual_units.isna().all()
                continue
            span = sold[(sold.transaction_date > low) & (sold.transaction_date <= low + period)].groupby(["product_category", "product_sku"]).quantity.sum()
            assert (products[column] == span.reindex(products.index).fillna(0)).all()
        for column in ("previous_units", "forecast_units"):
            sums = products.groupby("product_category")[column].sum()
            categories = part[part.level == "category"].set_index("product_category")[column]
            assert sums.to_dict() == pytest.approx(categories.to_dict())
            assert part[part.level == "total"][column].tolist() == pytest.approx([sums.sum()])


def test_later_lines_do_not_change_earlier_forecasts(spark):
    # Made-up lines: one product sold steadily, one new, one that appears after the first origins.
    day = dt.date(2020, 6, 1)
    rows = [("a", "p1", day - dt.timedelta(i), 10) for i in range(0, 200, 4)] + [("a", "p2", day - dt.timedelta(100), 5), ("b", "p3", day - dt.timedelta(10), 7)]
    schema = "product_category string, product_sku string, transaction_date date, quantity int"
    forecasts = []
    for extra in (0, 1000):
        changed = [(c, p, d, q + extra * (d < day and d > day - dt.timedelta(28))) for c, p, d, q in rows]
        got = demand_forecast(spark.createDataFrame(changed, schema)).where("level = 'product'").collect()
        forecasts.append({(r.origin, r.product_sku): round(r.forecast_units, 6) for r in got if r.origin < day})
    assert forecasts[0] == forecasts[1] and forecasts[0][day - dt.timedelta(28), "p1"] == pytest.approx(70, abs=2)
    assert demand_forecast(spark.createDataFrame([], schema)).count() == 0
