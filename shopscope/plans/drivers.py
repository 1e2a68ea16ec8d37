"""What moved each category's sales from one month to the next.

The change in a category's value is the sum of four parts: products that were
not sold the month before, products no longer sold, more or fewer units at the
old price, and the same units at a new price.

Lines are first summed per product and month. Every such row then counts
twice, once for its own month and once as the month before of the next, so
both months of a product meet in one aggregation without a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.functions.pricing import TOTAL
from shopscope.operators.joins import one_row
from shopscope.operators.materialize import materialize
from shopscope.plans.conformed import conform_sales
from shopscope.session import tune
from shopscope.sources.tables import load_tables


def sales_change_drivers(lines: DataFrame) -> DataFrame:
    """Per category and month: both months' values, and new_products, dropped_products, volume and price.

    A product's price in a month is its value per unit. Lines without a date
    or price, or with no positive quantity, don't count. The first month has
    no month before and is left out; an empty table gives no rows.
    """
    sold = lines.where("transaction_date is not null and avg_price is not null and quantity > 0")
    monthly = materialize(
        sold.groupBy("product_category", "product_sku", month_start("transaction_date").alias("month")).agg(
            F.sum(F.col("quantity") * F.col("avg_price")).cast(TOTAL).alias("value"),
            F.sum("quantity").alias("units"),
        )
    )
    span = one_row(monthly.agg(F.min("month").alias("_first"), F.max("month").alias("_last")))

    product = ["product_category", "product_sku"]
    current = monthly.select(*product, "month", "value", "units", F.lit(None).cast(TOTAL).alias("old_value"), F.lit(None).cast("long").alias("old_units"))
    previous = monthly.select(
        *product,
        F.add_months("month", 1).alias("month"),
        F.lit(None).cast(TOTAL).alias("value"),
        F.lit(None).cast("long").alias("units"),
        F.col("value").alias("old_value"),
        F.col("units").alias("old_units"),
    )
    both = (
        current.unionByName(previous)
        .groupBy(*product, "month")
        .agg(*[F.max(c).alias(c) for c in ("value", "units", "old_value", "old_units")])
        .crossJoin(span)
        .where("month > _first and month <= _last")
    )

    def total(amount) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)

    # Null, and so left out of the sums, unless the product was sold in both months.
    at_old_price = F.col("units") * F.col("old_value").cast("double") / F.col("old_units")
    volume = at_old_price - F.col("old_value").cast("double")
    price = F.col("value").cast("double") - at_old_price
    return both.groupBy("product_category", "month").agg(
        total("old_value").alias("previous_value"),
        total("value").alias("value"),
        total(F.when(F.col("old_units").isNull(), F.col("value"))).alias("new_products"),
        total(F.when(F.col("units").isNull(), -F.col("old_value"))).alias("dropped_products"),
        F.round(F.coalesce(F.sum(volume), F.lit(0.0)), 4).alias("volume"),
        F.round(F.coalesce(F.sum(price), F.lit(0.0)), 4).alias("price"),
    )


def sales_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    clean, _ = conform_sales(load_tables(spark, data_dir))
    return sales_change_drivers(clean)
