"""Priced order lines: the shared base of every customer analysis.

Each order line is joined to its category's tax rate, to the coupon offered
for its category in its calendar month (any year), and to its customer's
attributes. Lines of unknown customers drop out; repeated customer or coupon
rows multiply a line, exactly as the equality joins imply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_abbrev
from shopscope.functions.pricing import invoice_value
from shopscope.operators.materialize import materialize
from shopscope.session import tune
from shopscope.sources.sinks import published
from shopscope.sources.tables import Tables, load_tables

ATTRIBUTES = ("gender", "location")


def transaction_key() -> F.Column:
    """'customer-transaction' text key; null when either part is null."""
    return F.concat(
        F.col("customer_id").cast("string"), F.lit("-"), F.col("transaction_id").cast("string")
    )


def with_prices(lines: DataFrame, tax: DataFrame, coupons: DataFrame) -> DataFrame:
    """lines with their invoice_value and the coupon_code, gst and discount_pct that it is made of."""
    tax_side = tax.select("product_category", "gst")
    coupon_side = coupons.select(
        F.col("month").alias("_coupon_month"),
        "product_category",
        "coupon_code",
        "discount_pct",
    )
    return (
        lines.withColumn("_coupon_month", month_abbrev("transaction_date"))
        .join(tax_side, "product_category", "left")
        .join(coupon_side, ["_coupon_month", "product_category"], "left")
        .select(*lines.columns, invoice_value().alias("invoice_value"), "coupon_code", "gst", "discount_pct")
    )


def price_lines(
    sales: DataFrame,
    tax: DataFrame,
    coupons: DataFrame,
    customers: DataFrame,
    keep_discount_pct: bool = False,
    attributes: Sequence[str] = ATTRIBUTES,
    price_first: bool = True,
) -> DataFrame:
    """Join the lookups and customers onto the lines and price each line.

    With keep_discount_pct the matched coupon percentage is kept as an extra
    last column, for analyses of the discount itself. `attributes` are the
    columns taken from the customer table.

    The join to the customers may shuffle the lines. Priced before it, they move
    one value instead of all that the price is made of. Where every column is
    kept anyway, price_first=False moves fewer: the price and its coupon and tax
    rate are then added after the join.
    """
    customer_side = customers.select("customer_id", *attributes)
    if price_first:
        priced = with_prices(sales, tax, coupons).join(customer_side, "customer_id", "inner")
    else:
        priced = with_prices(sales.join(customer_side, "customer_id", "inner"), tax, coupons)
    out = [F.col(c) for c in sales.columns] + [
        transaction_key().alias("unique_transaction_id"),
        F.col("invoice_value"),
        F.col("coupon_code"),
        F.col("gst"),
        *[F.col(c) for c in attributes],
    ]
    if keep_discount_pct:
        out.append(F.col("discount_pct"))
    return priced.select(*out)


def enrich_sales(
    tables: Tables, keep_discount_pct: bool = False, attributes: Sequence[str] = ATTRIBUTES, price_first: bool = True
) -> DataFrame:
    return price_lines(
        tables.online_sales,
        tables.tax_amount,
        tables.discount_coupon,
        tables.customers_data,
        keep_discount_pct=keep_discount_pct,
        attributes=attributes,
        price_first=price_first,
    )


def enriched_lines(spark: SparkSession, data_dir: str, keep_discount_pct: bool = False) -> DataFrame:
    """Priced lines read from data_dir, with the session tuned for the job."""
    tune(spark)
    return enrich_sales(load_tables(spark, data_dir), keep_discount_pct=keep_discount_pct)


def written_lines(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The given columns of the priced lines, written once for an analysis that reads them several times."""
    return materialize(enriched_lines(spark, data_dir).select(*columns), "priced_lines")


def enriched_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with a known customer, priced, written as the table enriched_sales."""
    return published(enriched_lines(spark, data_dir), "enriched_sales")


# Reference SQL of the priced lines over views of the four raw tables, as a
# plain statement of what enriched_sales_job returns; the tests run it in
# another SQL engine and compare.
ENRICHED_SALES_SQL = """
SELECT s.customer_id, s.transaction_id, s.transaction_date, s.product_sku, s.product_description,
       s.product_category, s.quantity, s.avg_price, s.delivery_charges, s.coupon_status, s.ingested_at,
       CAST(s.customer_id AS VARCHAR) || '-' || CAST(s.transaction_id AS VARCHAR) AS unique_transaction_id,
       CAST(ROUND(
         CASE WHEN d.coupon_code IS NOT NULL AND (s.coupon_status IS NULL OR s.coupon_status = 'Used')
              THEN s.quantity * s.avg_price * (1 - d.discount_pct * 0.01) * (1 + t.gst) + s.delivery_charges
              ELSE s.quantity * s.avg_price * (1 + t.gst) + s.delivery_charges
         END, 2) AS DECIMAL(18, 2)) AS invoice_value,
       d.coupon_code, t.gst, c.gender, c.location
FROM online_sales s
JOIN customers_data c ON s.customer_id = c.customer_id
LEFT JOIN tax_amount t ON s.product_category = t.product_category
LEFT JOIN discount_coupon d
  ON strftime(s.transaction_date, '%b') = d.month AND s.product_category = d.product_category
"""

# The priced lines with the matched coupon's discount percentage as a last
# column, as enriched_lines(..., keep_discount_pct=True) returns them.
ENRICHED_WITH_DISCOUNT_SQL = ENRICHED_SALES_SQL.replace(
    "d.coupon_code, t.gst, c.gender, c.location", "d.coupon_code, t.gst, c.gender, c.location, d.discount_pct"
)
