"""A refresh writes complete tables, and a run that stops halfway leaves them complete."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopscope.plans import refresh
from shopscope.sources.sinks import read_published
from shopscope.sources.tables import load_tables


def test_refresh_survives_a_stopped_run(spark, data_root, scratch_dir, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    first = {r.table_name: r.row_count for r in refresh.refresh(spark, d, scratch_dir).collect()}
    tables = load_tables(spark, d)
    assert set(first) == set(refresh.TABLES)
    assert first["enriched_sales"] == first["rfm_segmented_sales"] > 0

    coupons = read_published(spark, f"{scratch_dir}/discount_coupon_quarantine")
    unusable = F.col("month").isNull() | F.col("product_category").isNull() | F.col("coupon_code").isNull() | F.col("discount_pct").isNull()
    assert coupons.where("reason is not null").count() == tables.discount_coupon.where(unusable).count() > 0
    assert read_published(spark, f"{scratch_dir}/tax_amount_quarantine").count() == tables.tax_amount.where("product_category is null or gst is null").count()

    def stop(lines):
        raise RuntimeError("stopped halfway")

    monkeypatch.setattr(refresh.cohorts, "cohort_retention", stop)
    with pytest.raises(RuntimeError, match="stopped halfway"):
        refresh.refresh(spark, d, scratch_dir)
    assert {r.table_name: r.row_count for r in refresh.row_counts(spark, scratch_dir).collect()} == first
