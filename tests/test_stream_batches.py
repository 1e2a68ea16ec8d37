"""A long backlog of landed files is taken in few batches. The lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shopscope.sources.schemas import SCHEMAS
from shopscope.streaming import priced_lines
from shopscope.streaming.basket_counts import run_basket_counts
from shopscope.streaming.cohort_retention import run_cohort_retention
from shopscope.streaming.customer_metrics import run_customer_metrics
from shopscope.streaming.lapsed_customers import run_lapsed_customers
from shopscope.streaming.monthly_revenue import run_monthly_revenue
from shopscope.streaming.priced_lines import run_priced_lines

RUNS = [run_lapsed_customers, run_cohort_retention, run_customer_metrics, run_basket_counts, run_priced_lines, run_monthly_revenue]


@pytest.mark.parametrize("run", RUNS)
def test_number_of_batches_does_not_follow_the_number_of_files(spark, scratch_dir, monkeypatch, run):
    monkeypatch.setattr(priced_lines, "BATCHES", 1, raising=False)
    landing, sink, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "sink", "checkpoint"))
    day, arrived = dt.date(2019, 1, 1), dt.datetime(2019, 1, 2)
    sales = [(c, c, day, "S", "Cup", "Kitchen", 1, None, None, None, arrived) for c in (1, 2, 3)]
    spark.createDataFrame(sales, SCHEMAS["online_sales"]).repartition(3, "customer_id").write.option("maxRecordsPerFile", 1).parquet(landing)
    spark.createDataFrame([(1, "F", "Chicago", 1)], SCHEMAS["customers_data"]).write.parquet(os.path.join(scratch_dir, "customers_data.parquet"))
    for name in ("tax_amount", "discount_coupon"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    run(spark, landing, scratch_dir, sink, checkpoint)
    assert [f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()] == ["0"]
