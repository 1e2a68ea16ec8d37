"""Sizes that bound what one task of a sales job holds."""

from __future__ import annotations

import pytest

from shopscope.session import tune

SPLIT = "spark.sql.files.maxPartitionBytes"
SKEWED = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


@pytest.mark.parametrize("key, most", [(SPLIT, 16 << 20), (SKEWED, 64 << 20)])
@pytest.mark.parametrize("given, kept", [("256MB", False), ("1m", True)])
def test_large_sizes_are_lowered_and_small_ones_kept(spark, key, most, given, kept):
    before = spark.conf.get(key)
    spark.conf.set(key, given)
    try:
        tune(spark)
        assert spark.conf.get(key) == (given if kept else str(most))
    finally:
        spark.conf.set(key, before)
