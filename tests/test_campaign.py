"""Clean sales lines and campaign offers on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopscope.plans.campaign import campaign_offers
from shopscope.plans.conformed import conform_sales
from shopscope.plans.sales import enrich_sales
from shopscope.sources.schemas import SCHEMAS
from shopscope.sources.tables import Tables

JAN, DAY = dt.date(2020, 1, 5), dt.datetime(2020, 1, 6)


def _line(customer, order, category, price, status="Used", ingested=DAY):
    return (customer, order, JAN, "S", "Thing", category, 1, D(price), D("1.00"), status, ingested)


@pytest.fixture()
def tables(spark):
    rows = {
        "online_sales": [
            _line(1, 10, "Office", "100.00"),
            _line(1, 10, "Office", "100.00", ingested=DAY + dt.timedelta(days=3)),
            _line(1, 11, "office ", "50.00", "USED"),
            _line(2, 12, "Bags", "10.00", None),
            _line(3, 13, None, "10.00"),
            _line(9, 14, "Office", "10.00"),
            _line(None, 15, "Office", "10.00"),
        ],
        "tax_amount": [("Office", D("0.1000")), ("OFFICE", D("0.2000")), ("Bags", D("0.1000"))],
        "discount_coupon": [
            ("Jan", "Office", "B", D("10.00")),
            ("Jan", "office", "A", D("10.00")),
            ("Jan", "Office", None, D("90.00")),
            ("Feb", "Office", "F", D("20.00")),
            ("Feb", "Office", "F", D("20.00")),
            ("Feb", "Office", "E", D("5.00")),
        ],
        "customers_data": [
            (1, " f", "Chicago ", 5),
            (1, "Male", "Austin", 3),
            (2, None, None, None),
            (2, "  ", "Boston", None),
            (3, "M", "Boston", 1),
        ],
    }
    return Tables(**{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in rows})


def test_conformed_lines_have_one_rate_coupon_and_customer(tables):
    clean, unknown = conform_sales(tables)
    got = {r.transaction_id: r for r in clean.collect()}
    assert clean.count() == 4 and sorted(got) == [10, 11, 12, 13]
    first = got[10]
    assert (first.product_category, first.gst, first.coupon_code, first.discount_pct) == ("office", D("0.2"), "A", D("10"))
    assert (first.gender, first.location, first.ingested_at) == ("F", "chicago", DAY)
    assert first.invoice_value == D("109.00") and got[11].invoice_value == D("55.00")
    assert (got[12].gender, got[12].location, got[12].coupon_status, got[12].invoice_value) == (None, "boston", None, D("12.00"))
    assert (got[13].product_category, got[13].gst, got[13].invoice_value) == (None, None, None)
    assert sorted(r.transaction_id for r in unknown.collect()) == [14, 15]


def test_offers_follow_the_spend_in_categories_with_a_live_coupon(tables):
    rows = campaign_offers(enrich_sales(tables), tables.discount_coupon).collect()
    got = {r.customer_id: r for r in rows}
    assert len(rows) == len(got) == 3
    assert {r.offer_month for r in rows} == {dt.date(2020, 2, 1)}
    assert (got[1].product_category, got[1].coupon_code, got[1].discount_pct) == ("Office", "F", D("20"))
    assert got[2].coupon_code is None and got[2].category_spend is None
    assert got[3].product_category is None
