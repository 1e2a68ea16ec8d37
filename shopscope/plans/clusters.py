"""Learned RFM segments: k-means over standardized recency, frequency and spend.

The rule-based segments cut each metric at its quartiles. This job lets the
data place the boundaries: the per-customer recency, frequency and spend are
standardized to mean 0 and unit variance, and Spark ML's k-means (k-means||
seeding, Lloyd iterations run as distributed aggregates) groups them.

Customers without a dated purchase have no recency and customers whose
lines are all unpriced have no spend; their missing values are filled with
the median of the metric for fitting, so every customer is assigned a
cluster and none is dropped. The reported metrics stay as they are.

Cluster ids are ordered by the centre's value score (frequency plus spend
minus recency, in standardized units), so cluster 0 holds the least valuable
customers whatever order k-means found the centres in.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.plans.rfm import customer_metrics
from shopscope.plans.sales import enriched_lines

METRICS = ("recency", "frequency", "monetary")
CLUSTERS = 4
SEED = 20190101


def fit_clusters(rfm: DataFrame, k: int = CLUSTERS, seed: int = SEED, max_iter: int = 40):
    """The fitted pipeline: fill missing metrics, standardize, k-means."""
    filled = [f"_{m}_filled" for m in METRICS]
    features = rfm.select("customer_id", *METRICS, *[F.col(m).cast("double").alias(f"_{m}") for m in METRICS])
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=[f"_{m}" for m in METRICS], outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_scaled", predictionCol="_kmeans_id"),
        ]
    )
    return pipeline.fit(features), features


def value_order(centres) -> list[int]:
    """k-means ids sorted from the least to the most valuable centre."""
    score = [float(c[1] + c[2] - c[0]) for c in centres]
    return sorted(range(len(centres)), key=lambda i: score[i])


def assign_clusters(rfm: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Per customer: its metrics, cluster (0 = least valuable) and distance to the centre."""
    model, features = fit_clusters(rfm, k, seed)
    centres = model.stages[-1].clusterCenters()
    order = value_order(centres)
    rank = {kmeans_id: pos for pos, kmeans_id in enumerate(order)}
    # The k x 3 centres are literals of the plan; every row is scored in place.
    relabel = F.element_at(F.array(*[F.lit(rank[i]) for i in range(len(centres))]), F.col("_kmeans_id") + 1)
    centre = F.element_at(
        F.array(*[F.array(*[F.lit(float(v)) for v in centres[i]]) for i in range(len(centres))]),
        F.col("_kmeans_id") + 1,
    )
    scaled = vector_to_array("_scaled")
    squared = sum((scaled[j] - centre[j]) * (scaled[j] - centre[j]) for j in range(len(METRICS)))
    return model.transform(features).select(
        "customer_id",
        *METRICS,
        relabel.cast("int").alias("cluster"),
        F.sqrt(squared).alias("distance"),
    )


def cluster_profile(assigned: DataFrame) -> DataFrame:
    """Per cluster: customers and the mean of each metric in original units."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in METRICS],
        F.avg("distance").alias("mean_distance"),
    )


def rfm_kmeans_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_clusters(customer_metrics(enriched_lines(spark, data_dir)))
