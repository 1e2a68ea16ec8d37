"""One continuous numbering over rows that are sorted by several tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopscope.operators.ranking import number_in_order


def test_numbers_run_on_from_task_to_task(spark):
    rng = random.Random(3)
    # Half of all rows share one price.
    rows = [(rng.choice([5, rng.randrange(100)]) if i % 10 else None, i % 700) for i in range(3000)]
    df = spark.createDataFrame(rows, "price int, customer int")
    order = [F.col("price").asc_nulls_first(), F.col("customer").asc()]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert df.repartitionByRange(*order).select(F.spark_partition_id()).distinct().count() > 1
        got = number_in_order(df, order, "n").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    got = [(r.price, r.customer) for r in sorted(got, key=lambda r: r.n) ]
    assert got == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
