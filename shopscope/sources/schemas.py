"""Declared column types of the four input tables.

Every reader casts to these types, so money is exact decimal from the first
operator on and the analyses never depend on what a file happens to store.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

ONLINE_SALES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("product_sku", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("avg_price", MONEY),
        T.StructField("delivery_charges", MONEY),
        T.StructField("coupon_status", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CUSTOMERS_DATA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("tenure_months", T.IntegerType()),
    ]
)

TAX_AMOUNT = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("gst", T.DecimalType(5, 4)),
    ]
)

DISCOUNT_COUPON = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
        T.StructField("discount_pct", T.DecimalType(5, 2)),
    ]
)

SCHEMAS = {
    "online_sales": ONLINE_SALES,
    "customers_data": CUSTOMERS_DATA,
    "tax_amount": TAX_AMOUNT,
    "discount_coupon": DISCOUNT_COUPON,
}

SALES_COLUMNS = [f.name for f in ONLINE_SALES.fields]
