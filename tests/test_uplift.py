"""Coupon effects on made-up lines whose true effect is known, and on the tables with shifted and shuffled coupons."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize
from shopscope.plans.conformed import conform_sales
from shopscope.plans.uplift import coupon_lines, coupon_uplift
from shopscope.sources.tables import load_tables

SCHEMA = "product_category string, month int, price double, gender string, earlier int, used int, quantity double"


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return materialize(coupon_lines(conform_sales(load_tables(spark, os.path.join(data_root, "sf0.1")))[0]))


def _rows(df):
    return {r.product_category: r for r in df.collect()}


def test_added_units_on_used_lines_raise_the_effect(lines):
    before = _rows(coupon_uplift(lines))
    after = _rows(coupon_uplift(lines.withColumn("quantity", F.col("quantity") + 7 * F.col("used"))))
    large = [c for c, r in before.items() if r.lines >= 1000]
    assert len(large) > 5
    for c in large:
        assert after[c].effect - before[c].effect == pytest.approx(7, rel=0.01)


def test_shuffled_coupons_have_no_effect(lines):
    # Whether a coupon was used is drawn anew, with the same share in every category.
    share = lines.groupBy("product_category").agg(F.avg("used").alias("share"))
    shuffled = materialize(lines.join(share, "product_category").withColumn("used", (F.rand(5) < F.col("share")).cast("int")).drop("share"))
    spread = {r.product_category: r for r in shuffled.groupBy("product_category").agg(
        F.var_samp(F.when(F.col("used") == 1, F.col("quantity"))).alias("v1"), F.var_samp(F.when(F.col("used") == 0, F.col("quantity"))).alias("v0"),
    ).collect()}
    for c, r in _rows(coupon_uplift(shuffled)).items():
        if r.lines >= 1000:
            plain = np.sqrt(spread[c].v1 / r.used_lines + spread[c].v0 / (r.lines - r.used_lines))
            assert abs(r.effect) <= 5 * r.std_error and r.std_error <= 1.2 * plain


def test_right_if_either_model_is(spark):
    """The true effect is 2. Coupon use and quantity both follow the price, each in one category in a way its model can't state."""
    draw, size, rows = np.random.default_rng(5), 20_000, []
    for category in ("use follows the model", "quantity follows the model"):
        price, month = draw.uniform(1, 50, size), draw.integers(1, 13, size)
        log = np.log1p(price)
        odd = 4.0 * (np.sin(3 * log) > 0)
        known = 1.5 * log - 4 + 0.1 * (month == 6)
        chance = 1 / (1 + np.exp(-(known if category.startswith("use") else odd - 2)))
        used = draw.random(size) < chance
        quantity = 2 * used + (odd + known if category.startswith("use") else 3 * known) + draw.normal(size=size)
        rows += [(category, int(m), float(p), None, 0, int(u), float(q)) for m, p, u, q in zip(month, price, used, quantity)]
    for r in _rows(coupon_uplift(spark.createDataFrame(rows, SCHEMA))).values():
        assert abs(r.effect - 2) < 4 * r.std_error < 0.4, r
        assert abs(r.plain_difference - 2) > 4 * r.std_error


def test_categories_without_a_comparison(spark):
    # Made-up lines: one category whose coupons were always used, one with a used and an unused line.
    rows = [("always", 1, 5.0, "F", 0, 1, 2.0)] * 5 + [("both", 1, 5.0, "F", 0, 1, 3.0), ("both", 2, 5.0, "M", 1, 0, 1.0)]
    got = _rows(coupon_uplift(spark.createDataFrame(rows, SCHEMA)))
    assert got.keys() == {"both"} and got["both"].plain_difference == 2
    assert coupon_uplift(spark.createDataFrame([], SCHEMA)).count() == 0
