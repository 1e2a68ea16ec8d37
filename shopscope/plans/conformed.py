"""Clean sales lines: each delivered line once, with one rate, coupon and customer.

The raw tables repeat lines, spell one category in several ways and hold
conflicting rows for some customers and coupons. Here, text is compared
without outer spaces and in lower case, and every lookup is first reduced to
one row per key by a fixed rule, so no join repeats a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_abbrev
from shopscope.functions.pricing import invoice_value
from shopscope.operators.joins import copy_per_salt, with_salt
from shopscope.operators.materialize import materialize
from shopscope.plans.quality import dedupe_sales_lines
from shopscope.sources.schemas import SALES_COLUMNS
from shopscope.session import tune
from shopscope.sources.sinks import published
from shopscope.sources.tables import Tables, load_tables


def clean_text(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


def best_coupons(coupons: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the complete coupon row with the largest discount, then the smallest code."""
    best = F.min(F.struct((-F.col("discount_pct")).alias("less"), "coupon_code", "discount_pct"))
    complete = coupons.where("coupon_code is not null and discount_pct is not null")
    return complete.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.coupon_code", "_best.discount_pct")


def one_customer_row(customers: DataFrame) -> DataFrame:
    """Per customer, the row of the longest tenure, then the smallest location and gender; nulls come last."""
    gender = F.nullif(F.upper(F.substring(F.trim("gender"), 1, 1)), F.lit(""))
    rows = customers.select("customer_id", "tenure_months", clean_text("location").alias("location"), gender.alias("gender"))
    order = F.struct(
        F.col("tenure_months").isNull().alias("no_tenure"),
        (-F.col("tenure_months")).alias("less"),
        F.col("location").isNull().alias("no_location"),
        "location",
        F.col("gender").isNull().alias("no_gender"),
        "gender",
    )
    return (
        rows.where("customer_id is not null")
        .groupBy("customer_id")
        .agg(F.min(order).alias("_first"))
        .select("customer_id", "_first.gender", "_first.location", F.lit(True).alias("_known"))
    )


def match_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each delivered line once, with its customer's attributes; _known is null where there is no such customer.

    One account may hold a large part of all lines, so each customer's lines are
    dealt over several tasks. Copies of a line share its order and product and
    stay together, so one shuffle serves both the grouping and the join.
    """
    dealt = with_salt(sales, ["transaction_id", "product_sku"]).repartition("customer_id", "_salt")
    lines = dedupe_sales_lines(dealt, ["_salt"]).drop("copies")
    return lines.join(copy_per_salt(one_customer_row(customers)), ["customer_id", "_salt"], "left").drop("_salt")


def conform_sales(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """(clean priced lines, deduplicated lines without a known customer)."""
    matched = materialize(match_customers(tables.online_sales, tables.customers_data), "matched_lines")

    rates = tables.tax_amount.groupBy(clean_text("product_category").alias("product_category")).agg(F.max("gst").alias("gst"))
    offers = tables.discount_coupon.withColumn("product_category", clean_text("product_category"))
    offers = best_coupons(offers, ["month", "product_category"]).withColumnRenamed("month", "_month")
    clean = (
        matched.where("_known")
        .withColumn("product_category", clean_text("product_category"))
        .withColumn("coupon_status", clean_text("coupon_status"))
        .withColumn("_month", month_abbrev("transaction_date"))
        .join(rates, "product_category", "left")
        .join(offers, ["_month", "product_category"], "left")
    )
    columns = [*SALES_COLUMNS, "gst", "coupon_code", "discount_pct", "gender", "location"]
    return (
        clean.select(*columns, invoice_value(used="used").alias("invoice_value")),
        matched.where("_known is null").select(*SALES_COLUMNS),
    )


def conformed_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines, written as a table; lines of unknown customers go to a quarantine table."""
    tune(spark)
    clean, unknown = conform_sales(load_tables(spark, data_dir))
    published(unknown, "conformed_sales_quarantine")
    return published(clean, "conformed_sales")
