"""Bounded-memory estimates: distinct customers, invoice percentiles and
frequent products.

Each estimate keeps a fixed-size sketch per group and task, merged across tasks,
so memory does not grow with the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.plans.sales import enriched_lines
from shopscope.session import tune
from shopscope.sources.tables import read_table

# Hash entries per sketch, as a power of two: exact up to that many customers, within about 1% beyond.
SKETCH_BITS = 15


def approx_distinct_customers_by_month(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("transaction_date").isNotNull())
    customers = F.expr(f"theta_sketch_estimate(theta_sketch_agg(customer_id, {SKETCH_BITS}))")
    return dated.groupBy(month_start("transaction_date").alias("month"), "product_category").agg(customers.cast("long").alias("customers"))


def approx_invoice_quantiles_by_category(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    priced = lines.where(F.col("invoice_value").isNotNull())
    q = F.percentile_approx("invoice_value", [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy("product_category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "product_category",
        "lines",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_top_products(sales: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """SKUs with at least `share` of all lines, from one pass with `tracked` counters.

    At most 1 / share products can qualify. Estimates are never too low, and
    too high by at most a few ten-thousandths of all lines.
    """
    top = F.expr(f"approx_top_k(product_sku, {math.ceil(2 / share)}, {tracked})")
    found = sales.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).select("rows", F.explode("top").alias("hit"))
    return found.where(F.col("hit.item").isNotNull() & (F.col("hit.count") >= share * F.col("rows"))).select(
        F.col("hit.item").alias("product_sku"), F.col("hit.count").alias("lines")
    )


# --- jobs: (spark, data_dir) -> DataFrame -------------------------------------------------


def approx_distinct_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(enriched_lines(spark, data_dir))


def approx_invoice_quantiles_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_invoice_quantiles_by_category(enriched_lines(spark, data_dir))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return approx_top_products(read_table(spark, data_dir, "online_sales"))
