"""Whole order lines are moved between tasks no more often than a job needs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from shopscope.plans.quality import duplicate_sales_lines
from shopscope.plans.rfm import frequency_monetary, known_customer_totals, segment_sales
from shopscope.plans.sales import enrich_sales
from shopscope.sources.schemas import SCHEMAS
from shopscope.sources.tables import Tables, load_tables


@pytest.fixture()
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {key: spark.conf.get(key) for key in keys}
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_deliveries_are_found_with_one_shuffle(spark, no_broadcast):
    day, price = dt.date(2019, 1, 1), Decimal("5.00")
    arrivals = {1: [2, 2, 3], 2: [2, 2], 3: [2], None: [4, 5]}
    sales = [(1, order, day, "S", None, "Kitchen", 1, price, price, None, dt.datetime(2019, 1, at)) for order, days in arrivals.items() for at in days]
    found = duplicate_sales_lines(spark.createDataFrame(sales, SCHEMAS["online_sales"]))
    assert {r.transaction_id: (r.copies, r.distinct_arrivals) for r in found.collect()} == {1: (3, 2), 2: (2, 1), None: (2, 2)}
    assert _plan(found).count("Exchange hashpartitioning") == 1


def test_segments_reach_the_lines_through_the_customers(spark, data_root, no_broadcast):
    tables = load_tables(spark, os.path.join(data_root, "sf0.001"))
    lines, segmented = enrich_sales(tables), segment_sales(tables)
    assert segmented.columns == [*lines.columns, "customer_segment"]
    assert segmented.drop("customer_segment").exceptAll(lines).count() == lines.exceptAll(segmented.drop("customer_segment")).count() == 0
    # The segments add no shuffle to those of the priced lines.
    assert _plan(segmented).count("Exchange hashpartitioning") == _plan(lines).count("Exchange hashpartitioning")


def test_totals_per_customer_need_no_join_of_lines(spark, no_broadcast):
    day, price = dt.date(2019, 1, 1), Decimal("5.00")
    sales = [(customer, order, day, "S", None, "Kitchen", 1, price, price, None, None) for customer, order in [(1, 7), (1, 7), (1, None), (2, 7), (3, 8), (None, 9)]]
    rows = {
        "online_sales": sales,
        "tax_amount": [("Kitchen", Decimal("0.1000"))],
        "discount_coupon": [("Jan", "Kitchen", "SALE10", Decimal("10.00"))],
        # Customer 2 has two rows, so each of their lines counts twice; customer 3 is unknown.
        "customers_data": [(1, "F", "Chicago", 5), (2, "M", "Chicago", 5), (2, "M", "Boston", 6), (None, "M", "Boston", 6)],
    }
    tables = Tables(**{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in rows})
    totals = known_customer_totals(tables)
    assert {r.customer_id: (r.frequency, r.monetary) for r in totals.collect()} == {1: (1, Decimal("29.85")), 2: (1, Decimal("19.90"))}
    assert sorted(totals.collect()) == sorted(frequency_monetary(enrich_sales(tables)).collect())
