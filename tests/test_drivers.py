"""The parts of a monthly change in sales, worked out by hand and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from shopscope.plans.drivers import sales_change_drivers, sales_change_drivers_job

SCHEMA = "product_category string, product_sku string, transaction_date date, quantity int, avg_price decimal(12,2)"


def _line(category, sku, month, quantity, price, day=5):
    date = None if month is None else dt.date(2019, month, day)
    return category, sku, date, quantity, None if price is None else Decimal(price)


def test_parts_of_the_change(spark):
    lines = [
        _line("tea", "pot", 1, 2, "10.00"),
        _line("tea", "pot", 2, 1, "12.00"),
        _line("tea", "pot", 2, 2, "12.00", day=28),
        _line("tea", "cup", 1, 4, "1.50"),
        _line("tea", "jar", 2, 1, "7.00"),
        _line("ink", "pen", 1, 1, "3.00"),
        _line("ink", "pen", 4, 1, "3.00"),
        # Lines that don't count.
        _line("tea", "pot", None, 5, "10.00"),
        _line("tea", "pot", 2, 0, "10.00"),
        _line("tea", "pot", 2, None, "10.00"),
        _line("tea", "pot", 2, -1, "10.00"),
        _line("tea", "pot", 2, 1, None),
    ]
    rows = sales_change_drivers(spark.createDataFrame(lines, SCHEMA)).collect()
    got = {(r.product_category, r.month.month): tuple(map(float, r[2:])) for r in rows}
    assert got == {
        # previous value, value, new, dropped, volume, price
        ("tea", 2): (26.0, 43.0, 7.0, -6.0, 10.0, 6.0),
        ("tea", 3): (43.0, 0.0, 0.0, -43.0, 0.0, 0.0),
        ("ink", 2): (3.0, 0.0, 0.0, -3.0, 0.0, 0.0),
        ("ink", 4): (0.0, 3.0, 3.0, 0.0, 0.0, 0.0),
    }


def test_no_lines_give_no_rows(spark):
    assert sales_change_drivers(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parts_add_up_on_the_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = sales_change_drivers_job(spark, os.path.join(data_root, folder)).collect()
        assert rows
        for r in rows:
            parts = float(r.new_products + r.dropped_products) + r.volume + r.price
            assert abs(parts - float(r.value - r.previous_value)) < 0.001
