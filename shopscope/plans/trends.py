"""Sales trends: revenue, orders, customers, lines and units over time.

Distinct counts of orders and customers are computed by reducing in levels
instead of with several DISTINCT aggregates (which Spark would expand into
one copy of every line per distinct column): lines reduce to orders, orders
to customers, customers to the report's groups. Each level aggregates
map-side before it shuffles, so hot customers and large orders stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.functions.pricing import TOTAL, tax_amount
from shopscope.operators.materialize import materialize
from shopscope.plans.sales import ENRICHED_SALES_SQL, enriched_lines


def _keyed(lines: DataFrame, keys: Sequence[Column]) -> DataFrame:
    dated = lines.where(F.col("transaction_date").isNotNull())
    return dated.select(
        *keys, "customer_id", "unique_transaction_id", "invoice_value", "quantity"
    )


def order_rollup(lines: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Per group of `keys`: revenue, orders, customers, lines and units."""
    rows = _keyed(lines, keys)
    names = [k for k in rows.columns[: len(keys)]]
    per_order = rows.groupBy(*names, "customer_id", "unique_transaction_id").agg(
        F.sum("invoice_value").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
    )
    per_customer = per_order.groupBy(*names, "customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count("unique_transaction_id").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
    )
    return per_customer.groupBy(*names).agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("orders").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
    )


def _per_order(revenue: str = "revenue", orders: str = "orders") -> Column:
    return F.when(F.col(orders) > 0, F.col(revenue).cast("double") / F.col(orders))


def sales_trend(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly metrics, optionally per attribute (category, gender, location)."""
    keys = [F.col(b) for b in by] + [month_start("transaction_date").alias("month")]
    rolled = order_rollup(lines, keys)
    return rolled.select(
        *by, "month", "revenue", "orders", "customers", "lines", "units", _per_order().alias("revenue_per_order")
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    rolled = order_rollup(lines, [F.col("transaction_date")])
    return rolled.select("transaction_date", "revenue", "orders", "customers", "lines")


def weekday_sales(lines: DataFrame) -> DataFrame:
    """Revenue and orders per ISO weekday, Monday = 1."""
    dated = lines.where(F.col("transaction_date").isNotNull()).select(
        (F.weekday("transaction_date") + F.lit(1)).cast("int").alias("weekday"),
        "transaction_date",
        "unique_transaction_id",
        "invoice_value",
    )
    per_day_order = materialize(
        dated.groupBy("weekday", "transaction_date", "unique_transaction_id").agg(F.sum("invoice_value").alias("revenue"))
    )
    per_order = per_day_order.groupBy("weekday", "unique_transaction_id").agg(F.sum("revenue").alias("revenue"))
    money = per_order.groupBy("weekday").agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"), F.count("unique_transaction_id").alias("orders")
    )
    days = per_day_order.select("weekday", "transaction_date").distinct().groupBy("weekday").agg(
        F.count(F.lit(1)).alias("days")
    )
    return money.join(days, "weekday").select(
        "weekday", "revenue", "orders", "days", (F.col("revenue").cast("double") / F.col("days")).alias("revenue_per_day")
    )


def delivery_charge_share(lines: DataFrame) -> DataFrame:
    priced = lines.where(F.col("transaction_date").isNotNull() & F.col("invoice_value").isNotNull())
    monthly = priced.groupBy(month_start("transaction_date").alias("month")).agg(
        F.sum("invoice_value").cast(TOTAL).alias("revenue"),
        F.sum("delivery_charges").cast(TOTAL).alias("delivery"),
    )
    return monthly.select(
        "month",
        "revenue",
        "delivery",
        F.when(F.col("revenue") != 0, F.col("delivery").cast("double") / F.col("revenue").cast("double")).alias(
            "delivery_share"
        ),
    )


def tax_collected_by_category(lines_with_discount: DataFrame) -> DataFrame:
    """Tax per (month, category); needs the matched discount_pct column."""
    dated = lines_with_discount.where(F.col("transaction_date").isNotNull())
    return dated.groupBy(month_start("transaction_date").alias("month"), "product_category").agg(
        F.sum(F.when(F.col("gst").isNotNull(), tax_amount())).cast(TOTAL).alias("tax"),
        F.count(F.when(F.col("gst").isNull(), 1)).alias("untaxed_lines"),
    )


# --- jobs: (spark, data_dir) -> DataFrame -------------------------------------------------


def sales_trend_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_trend(enriched_lines(spark, data_dir))


def sales_trend_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_trend(enriched_lines(spark, data_dir), ["product_category"])


def sales_trend_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_trend(enriched_lines(spark, data_dir), ["gender"])


def sales_trend_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_trend(enriched_lines(spark, data_dir), ["location"])


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales(enriched_lines(spark, data_dir))


def weekday_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_sales(enriched_lines(spark, data_dir))


def delivery_charge_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_charge_share(enriched_lines(spark, data_dir))


def tax_collected_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_collected_by_category(enriched_lines(spark, data_dir, keep_discount_pct=True))


# Reference SQL of the trend reports over views of the four raw tables; each
# statement says what the job of the same name returns.
_LINES = f"enriched_sales AS ({ENRICHED_SALES_SQL})"

_TREND_METRICS = """
       CAST(SUM(invoice_value) AS DECIMAL(38, 2)) AS revenue,
       COUNT(DISTINCT unique_transaction_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) AS lines,
       SUM(quantity) AS units,
       CASE WHEN COUNT(DISTINCT unique_transaction_id) > 0
            THEN CAST(SUM(invoice_value) AS DOUBLE) / COUNT(DISTINCT unique_transaction_id) END
         AS revenue_per_order
FROM enriched_sales WHERE transaction_date IS NOT NULL GROUP BY ALL
"""

SALES_TREND_MONTHLY_SQL = f"""
WITH {_LINES}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_TREND_METRICS}
"""

SALES_TREND_BY_CATEGORY_SQL = f"""
WITH {_LINES}
SELECT product_category, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_TREND_METRICS}
"""

SALES_TREND_BY_GENDER_SQL = f"""
WITH {_LINES}
SELECT gender, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_TREND_METRICS}
"""

SALES_TREND_BY_LOCATION_SQL = f"""
WITH {_LINES}
SELECT location, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_TREND_METRICS}
"""

DAILY_SALES_SQL = f"""
WITH {_LINES}
SELECT transaction_date, CAST(SUM(invoice_value) AS DECIMAL(38, 2)) AS revenue,
       COUNT(DISTINCT unique_transaction_id) AS orders, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) AS lines
FROM enriched_sales WHERE transaction_date IS NOT NULL GROUP BY transaction_date
"""

WEEKDAY_SALES_SQL = f"""
WITH {_LINES}
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday,
       CAST(SUM(invoice_value) AS DECIMAL(38, 2)) AS revenue,
       COUNT(DISTINCT unique_transaction_id) AS orders,
       COUNT(DISTINCT transaction_date) AS days,
       CAST(SUM(invoice_value) AS DOUBLE) / COUNT(DISTINCT transaction_date) AS revenue_per_day
FROM enriched_sales WHERE transaction_date IS NOT NULL GROUP BY 1
"""

DELIVERY_CHARGE_SHARE_SQL = f"""
WITH {_LINES}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(SUM(invoice_value) AS DECIMAL(38, 2)) AS revenue,
       CAST(SUM(delivery_charges) AS DECIMAL(38, 2)) AS delivery,
       CASE WHEN SUM(invoice_value) <> 0 THEN CAST(SUM(delivery_charges) AS DOUBLE) / CAST(SUM(invoice_value) AS DOUBLE) END
         AS delivery_share
FROM enriched_sales
WHERE transaction_date IS NOT NULL AND invoice_value IS NOT NULL GROUP BY 1
"""

TAX_COLLECTED_BY_CATEGORY_SQL = """
WITH lines AS (
  SELECT s.transaction_date, s.product_category, s.quantity, s.avg_price, t.gst,
         CASE WHEN d.coupon_code IS NOT NULL AND (s.coupon_status IS NULL OR s.coupon_status = 'Used')
              THEN 1 - d.discount_pct * 0.01 ELSE 1 END AS d
  FROM online_sales s
  JOIN customers_data c ON s.customer_id = c.customer_id
  LEFT JOIN tax_amount t ON s.product_category = t.product_category
  LEFT JOIN discount_coupon d
    ON strftime(s.transaction_date, '%b') = d.month AND s.product_category = d.product_category
  WHERE s.transaction_date IS NOT NULL)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, product_category,
       CAST(SUM(CASE WHEN gst IS NOT NULL THEN ROUND(quantity * avg_price * d * gst, 2) END) AS DECIMAL(38, 2)) AS tax,
       COUNT(*) FILTER (WHERE gst IS NULL) AS untaxed_lines
FROM lines GROUP BY 1, 2
"""
