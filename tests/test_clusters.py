"""k-means RFM clusters: every customer assigned, to its nearest centre."""

from __future__ import annotations

import os
from decimal import Decimal

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shopscope.plans.clusters import assign_clusters, fit_clusters
from shopscope.plans.rfm import customer_metrics
from shopscope.plans.sales import enriched_lines

RFM = "customer_id bigint, frequency bigint, monetary decimal(38,2), recency bigint"


def test_separated_groups_are_recovered_in_value_order(spark):
    # Made-up customers in three well separated groups, plus odd rows with
    # missing recency or spend.
    rows = []
    for i in range(10):
        rows.append((i, 1 + i % 2, Decimal(50 + i), 300 + i))  # lapsed, one or two orders
        rows.append((100 + i, 10 + i % 3, Decimal(2000 + 10 * i), 60 + i))  # regular
        rows.append((200 + i, 60 + i, Decimal(20000 + 100 * i), 2 + i % 3))  # best
    rows += [(900, 0, None, None), (901, 3, Decimal("80.00"), None)]
    got = assign_clusters(spark.createDataFrame(rows, RFM), k=3).collect()
    by_id = {r.customer_id: r.cluster for r in got}
    assert len(got) == len(rows)
    assert {by_id[i] for i in range(10)} == {0}
    assert {by_id[100 + i] for i in range(10)} == {1}
    assert {by_id[200 + i] for i in range(10)} == {2}
    assert by_id[900] is not None and by_id[901] is not None


def test_each_customer_sits_at_its_nearest_centre(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rfm = customer_metrics(enriched_lines(spark, d))
    assigned = assign_clusters(rfm)
    assert assigned.count() == rfm.count() == assigned.select("customer_id").distinct().count()
    assert assigned.where(F.col("cluster").isNull()).count() == 0

    model, features = fit_clusters(rfm)
    centres = np.array(model.stages[-1].clusterCenters())
    points = model.transform(features).select("customer_id", vector_to_array("_scaled").alias("v")).collect()
    ids = [r.customer_id for r in points]
    x = np.array([r.v for r in points])
    nearest = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)).min(axis=1)
    distance = {r.customer_id: r.distance for r in assigned.collect()}
    assert np.allclose([distance[i] for i in ids], nearest, rtol=1e-9, atol=1e-9)
