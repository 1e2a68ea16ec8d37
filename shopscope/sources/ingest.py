"""Ingestion: read raw tables with declared types, accept usable rows and set
the others aside in a quarantine table with the reason they failed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.session import new_work_dir, tune
from shopscope.sources.schemas import CUSTOMERS_DATA, ONLINE_SALES
from shopscope.sources.sinks import publish, read_published
from shopscope.sources.tables import read_table


def sales_checks() -> list[tuple[str, Column]]:
    """Checks on order lines, in the order they apply; a rejected row carries
    the reason of the first check it fails."""
    return [
        ("missing customer_id", F.col("customer_id").isNull()),
        ("missing transaction_id", F.col("transaction_id").isNull()),
        ("missing transaction_date", F.col("transaction_date").isNull()),
        ("missing quantity", F.col("quantity").isNull()),
        ("missing avg_price", F.col("avg_price").isNull()),
        ("quantity not above 0", F.col("quantity") <= 0),
    ]


def customer_checks() -> list[tuple[str, Column]]:
    return [("missing customer_id", F.col("customer_id").isNull())]


def tax_checks() -> list[tuple[str, Column]]:
    return [(f"missing {c}", F.col(c).isNull()) for c in ("product_category", "gst")]


def coupon_checks() -> list[tuple[str, Column]]:
    return [(f"missing {c}", F.col(c).isNull()) for c in ("month", "product_category", "coupon_code", "discount_pct")]


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


@dataclass(frozen=True)
class Split:
    accepted: DataFrame
    quarantined: DataFrame


def split_rows(df: DataFrame, checks: list[tuple[str, Column]], columns: list[str]) -> Split:
    """One pass computes the reason; accepted rows have none."""
    tagged = df.withColumn("reason", first_failure(checks))
    return Split(
        accepted=tagged.where(F.col("reason").isNull()).select(*columns),
        quarantined=tagged.where(F.col("reason").isNotNull()).select(*columns, "reason"),
    )


def split_sales(sales: DataFrame) -> Split:
    return split_rows(sales, sales_checks(), [f.name for f in ONLINE_SALES.fields])


def split_customers(customers: DataFrame) -> Split:
    return split_rows(customers, customer_checks(), [f.name for f in CUSTOMERS_DATA.fields])


def ingest(spark: SparkSession, data_dir: str, table: str, out_dir: str) -> tuple[str, str]:
    """Write accepted and quarantined rows of `table` as two published tables."""
    tune(spark)
    raw = read_table(spark, data_dir, table)
    split = split_sales(raw) if table == "online_sales" else split_customers(raw)
    accepted = publish(split.accepted, f"{out_dir}/{table}")
    quarantined = publish(split.quarantined, f"{out_dir}/{table}_quarantine")
    return accepted, quarantined


def ingest_online_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order lines into a fresh work folder; returns the accepted table."""
    out = new_work_dir(spark, "ingest")
    ingest(spark, data_dir, "online_sales", out)
    return read_published(spark, f"{out}/online_sales")


def ingest_customers_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "ingest")
    ingest(spark, data_dir, "customers_data", out)
    return read_published(spark, f"{out}/customers_data")


# Reference SQL over views of the raw tables: what each ingest job accepts,
# and the reason each quarantined row carries.
INGEST_ONLINE_SALES_SQL = """
SELECT * FROM online_sales
WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
  AND quantity IS NOT NULL AND avg_price IS NOT NULL AND quantity > 0
"""

ONLINE_SALES_QUARANTINE_SQL = """
SELECT *, CASE WHEN customer_id IS NULL THEN 'missing customer_id'
               WHEN transaction_id IS NULL THEN 'missing transaction_id'
               WHEN transaction_date IS NULL THEN 'missing transaction_date'
               WHEN quantity IS NULL THEN 'missing quantity'
               WHEN avg_price IS NULL THEN 'missing avg_price'
               ELSE 'quantity not above 0' END AS reason
FROM online_sales
WHERE customer_id IS NULL OR transaction_id IS NULL OR transaction_date IS NULL
   OR quantity IS NULL OR avg_price IS NULL OR quantity <= 0
"""

INGEST_CUSTOMERS_DATA_SQL = """
SELECT * FROM customers_data WHERE customer_id IS NOT NULL
"""
