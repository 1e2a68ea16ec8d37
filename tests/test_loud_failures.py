"""Results that cannot be right raise an error instead of being returned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopscope.operators import quantiles
from shopscope.plans import lifetime_value


@pytest.mark.parametrize("from_top", [False, True])
def test_a_cut_outside_its_bracket_raises(spark, monkeypatch, from_top):
    # Brackets without width around the answers of a very coarse sketch.
    monkeypatch.setattr(quantiles, "_MARGIN", 0)
    values = spark.range(0, 100_000, 1, 4).select(F.col("id").alias("v"))
    with pytest.raises(Exception, match="missed its target"):
        quantiles.exact_quantiles(values, {"v": "v"}, [0.25, 0.5, 0.75], accuracy=3, from_top=from_top).collect()


def test_a_forecast_with_too_many_terms_raises(spark, monkeypatch):
    customers = spark.createDataFrame([(3, 50, 60)], "x long, t_x long, T long")
    params = {"r": 1.0, "alpha": 30.0, "a": 0.8, "b": 2.5}
    alive, purchases = lifetime_value.expected_purchases(params, 90.0)
    row = customers.select(alive.alias("alive"), purchases.alias("purchases")).first()
    assert 0 < row.alive < 1 and 0 < row.purchases < 90
    monkeypatch.setattr(lifetime_value, "MAX_TERMS", 5)
    with pytest.raises(Exception, match="more terms"):
        customers.select(lifetime_value.expected_purchases(params, 90.0)[1]).collect()
