"""Ingestion keeps every usable row unchanged and quarantines the rest with the first failed check."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from shopscope.sources.ingest import (
    INGEST_CUSTOMERS_DATA_SQL,
    INGEST_ONLINE_SALES_SQL,
    ONLINE_SALES_QUARANTINE_SQL,
    ingest,
)
from shopscope.sources.sinks import read_published
from shopscope.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_splits_every_row(spark, data_root, folder, scratch_dir):
    d = os.path.join(data_root, folder)
    ingest(spark, d, "online_sales", scratch_dir)
    ingest(spark, d, "customers_data", scratch_dir)
    accepted = read_published(spark, f"{scratch_dir}/online_sales")
    quarantined = read_published(spark, f"{scratch_dir}/online_sales_quarantine")
    assert_same_rows(accepted, INGEST_ONLINE_SALES_SQL, d)
    assert_same_rows(quarantined, ONLINE_SALES_QUARANTINE_SQL, d)
    assert accepted.count() + quarantined.count() == read_table(spark, d, "online_sales").count()

    customers = read_published(spark, f"{scratch_dir}/customers_data")
    rejected = read_published(spark, f"{scratch_dir}/customers_data_quarantine")
    assert_same_rows(customers, INGEST_CUSTOMERS_DATA_SQL, d)
    assert customers.count() + rejected.count() == read_table(spark, d, "customers_data").count()
