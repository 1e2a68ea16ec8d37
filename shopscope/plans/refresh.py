"""One scheduled refresh of the reference analyses.

The run loads the four tables with their declared types, writes the unusable
rows of each with the reason to a quarantine table, prices the lines, and writes the priced lines and the four
reference analyses (RFM segments, cohort retention, cohort value, market
baskets) as tables named after them. Each table is written as a new complete
version next to the previous ones, and readers take the newest version whose
write finished; a run that stops halfway leaves the previous versions in
place and complete. The lines with segments are the priced lines with one more
column, so both tables come from one join of whole lines to their customers;
the other analyses read the written priced lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.plans import baskets, cohorts, rfm
from shopscope.session import checkpoint_root, setting, tune
from shopscope.sources.ingest import coupon_checks, split_customers, split_rows, split_sales, tax_checks
from shopscope.sources.sinks import publish, read_published
from shopscope.sources.tables import load_tables

TABLES = (
    "ingest_online_sales",
    "enriched_sales",
    "rfm_segmented_sales",
    "cohort_retention",
    "cohort_clv",
    "market_basket",
)


def refresh(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Write the six tables and the quarantines below output_root; returns (table_name, row_count) of the six."""
    tune(spark)
    # Spark's default takes 12 bytes for a time, this one 8.
    with setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        _write_tables(spark, data_dir, output_root.rstrip("/"))
    return row_counts(spark, output_root.rstrip("/"))


def _write_tables(spark: SparkSession, data_dir: str, root: str) -> None:
    """Check the four tables and write the quarantines and the six results below root."""
    tables = load_tables(spark, data_dir)
    split = split_sales(tables.online_sales)
    publish(split.accepted, f"{root}/ingest_online_sales")
    publish(split.quarantined, f"{root}/ingest_online_sales_quarantine")
    taxes, coupons = tables.tax_amount, tables.discount_coupon
    publish(split_customers(tables.customers_data).quarantined, f"{root}/customers_data_quarantine")
    publish(split_rows(taxes, tax_checks(), taxes.columns).quarantined, f"{root}/tax_amount_quarantine")
    publish(split_rows(coupons, coupon_checks(), coupons.columns).quarantined, f"{root}/discount_coupon_quarantine")

    publish(rfm.segment_sales(tables), f"{root}/rfm_segmented_sales")
    publish(read_published(spark, f"{root}/rfm_segmented_sales").drop("customer_segment"), f"{root}/enriched_sales")
    lines = read_published(spark, f"{root}/enriched_sales")
    publish(cohorts.cohort_retention(lines), f"{root}/cohort_retention")
    publish(cohorts.cohort_clv(lines), f"{root}/cohort_clv")
    # Baskets are formed per customer, where the short order number does for the whole key.
    orders = lines.withColumn("unique_transaction_id", F.col("transaction_id").cast("string"))
    publish(baskets.market_basket(orders), f"{root}/market_basket")


def row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Rows of the newest complete version of each refreshed table."""
    counts = [
        read_published(spark, f"{output_root}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def analytics_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh into the analytics folder below the session's checkpoint folder."""
    return refresh(spark, data_dir, f"{checkpoint_root(spark).rstrip('/')}/shopscope/analytics")
