"""Joins that deal the rows of a frequent key over several tasks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopscope.operators.joins import SALTS, join_spread
from shopscope.plans import life_stages, recommendations, sequences
from shopscope.plans.conformed import match_customers
from shopscope.sources.schemas import SCHEMAS

PURCHASES = [life_stages.monthly_histories, recommendations.purchases, sequences.dated_purchases]


def test_copies_of_a_lookup_count_towards_the_broadcast_limit(spark):
    # 50,000 rows are below the limit, their copies are far above it.
    lookup = spark.range(50_000).withColumnRenamed("id", "key")
    rows = spark.range(200_000).select((F.col("id") % 50_000).alias("key"), "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(50_000 * SALTS))
    try:
        joined = join_spread(rows, lookup, ["key"], ["id"])
        assert joined.count() == 200_000
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("purchases", PURCHASES)
def test_known_customers_are_not_copied_for_the_join(spark, purchases, monkeypatch):
    plans = []
    monkeypatch.setattr(life_stages, "materialize", lambda df, name: plans.append(df) or df)
    day = dt.date(2019, 1, 1)
    sales = [(c, 1, day, "S", "Cup", "Kitchen", 1, None, None, None, dt.datetime(2019, 1, 2)) for c in (1, 1, 2, None)]
    customers = spark.createDataFrame([(1, "F", "Chicago", 1), (1, "F", "Chicago", 1), (3, "M", "Chicago", 1)], SCHEMAS["customers_data"])
    found = purchases(spark.createDataFrame(sales, SCHEMAS["online_sales"]), customers)
    assert [r.customer_id for r in found.collect()] == [1]
    assert "_salt" not in (plans or [found])[0]._jdf.queryExecution().analyzed().toString()


def test_the_lines_of_one_customer_are_conformed_in_several_tasks(spark):
    day = dt.date(2019, 1, 1)
    # Every line arrives twice; all belong to one account.
    sales = [(1, order, day, "S", "Cup", "Kitchen", 1, None, None, None, dt.datetime(2019, 1, at)) for order in range(200) for at in (2, 3)]
    customers = spark.createDataFrame([(1, "F", "Chicago", 1)], SCHEMAS["customers_data"])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        matched = match_customers(spark.createDataFrame(sales, SCHEMAS["online_sales"]), customers)
        rows = matched.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(r.transaction_id for r in rows) == list(range(200)) and all(r._known for r in rows)
    assert len({r.task for r in rows}) > 1
