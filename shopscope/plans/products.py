"""Product reports: revenue per SKU, ranks, ABC classes and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.functions.pricing import TOTAL
from shopscope.operators.joins import one_row
from shopscope.operators.materialize import materialize
from shopscope.operators.ranking import rank_descending, running_totals
from shopscope.plans.sales import ENRICHED_SALES_SQL, enriched_lines, written_lines
from shopscope.sources.tables import read_table
from shopscope.session import tune

TOP_PER_CATEGORY = 5


def _sku_metrics(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Units, orders and revenue per `keys`, orders reduced through (keys, order)."""
    per_order = lines.groupBy(*keys, "unique_transaction_id").agg(
        F.sum("quantity").alias("units"), F.sum("invoice_value").alias("revenue")
    )
    return per_order.groupBy(*keys).agg(
        F.sum("units").cast("long").alias("units"),
        F.count("unique_transaction_id").alias("orders"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )


def main_description(lines: DataFrame) -> DataFrame:
    """Most frequent non-null description of each SKU; ties go to the smallest."""
    counts = (
        lines.where(F.col("product_description").isNotNull())
        .groupBy("product_sku", "product_description")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.groupBy("product_sku").agg(
        F.min_by("product_description", F.struct((-F.col("_n")).alias("n"), F.col("product_description").alias("d"))).alias(
            "description"
        )
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    # One row per SKU, written once: the total, the ranking passes and the
    # output all read it instead of re-pricing the lines. Every line has a
    # SKU, so the SKU revenues add up to the total revenue.
    described = materialize(_sku_metrics(lines, ["product_sku"]).join(main_description(lines), "product_sku", "left"))
    total = one_row(described.agg(F.sum("revenue").alias("_total")))
    ranked = rank_descending(described, "revenue")
    return ranked.crossJoin(total).select(
        "product_sku",
        "description",
        "units",
        "orders",
        "revenue",
        F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double")).alias(
            "revenue_share"
        ),
        F.col("_rank").alias("revenue_rank"),
    )


def top_products_per_category(lines: DataFrame, n: int = TOP_PER_CATEGORY) -> DataFrame:
    """Top n SKUs by revenue in each category; the rank filter is applied per
    task before the shuffle, so no category sends more than n rows per task."""
    per_category = (
        lines.groupBy("product_category", "product_sku")
        .agg(F.sum("invoice_value").cast(TOTAL).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("product_category").orderBy(F.desc("revenue"), F.asc("product_sku"))
    return (
        per_category.withColumn("position", F.row_number().over(w).cast("long"))
        .where(F.col("position") <= n)
        .select("product_category", "position", "product_sku", "revenue")
    )


def product_revenue_pareto(lines: DataFrame) -> DataFrame:
    revenue = materialize(
        _sku_metrics(lines, ["product_sku"]).where(F.col("revenue").isNotNull()).select("product_sku", "revenue")
    )
    total = one_row(revenue.agg(F.sum("revenue").alias("_total")))
    running = running_totals(revenue, "revenue", [F.asc("product_sku")], value="revenue", descending=True)
    share = F.col("_running").cast("double") / F.col("_total").cast("double")
    before = (F.col("_running") - F.col("revenue")).cast("double") / F.col("_total").cast("double")
    return running.crossJoin(total).select(
        "product_sku",
        "revenue",
        share.alias("cumulative_share"),
        F.when(before < 0.8, "A").when(before < 0.95, "B").otherwise("C").alias("abc_class"),
    )


def price_history(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("transaction_date").isNotNull() & F.col("avg_price").isNotNull())
    positive = F.col("quantity") > 0
    weight = F.when(positive, F.col("quantity").cast("decimal(10,0)") * F.col("avg_price"))
    monthly = rows.groupBy("product_sku", month_start("transaction_date").alias("month")).agg(
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
        F.sum(weight).alias("_weighted"),
        F.sum(F.when(positive, F.col("quantity"))).alias("_units"),
    )
    w = Window.partitionBy("product_sku").orderBy("month")
    previous = F.lag("min_price").over(w)
    return monthly.select(
        "product_sku",
        "month",
        "min_price",
        "max_price",
        (F.col("_weighted").cast("double") / F.col("_units").cast("double")).alias("weighted_price"),
        F.coalesce(previous != F.col("min_price"), F.lit(False)).alias("changed"),
    )


# --- jobs: (spark, data_dir) -> DataFrame -------------------------------------------------


def product_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["product_sku", "product_description", "unique_transaction_id", "quantity", "invoice_value"]
    return product_revenue(written_lines(spark, data_dir, columns))


def top_products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_category(enriched_lines(spark, data_dir))


def product_revenue_pareto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_revenue_pareto(enriched_lines(spark, data_dir))


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return price_history(read_table(spark, data_dir, "online_sales"))


# Reference SQL of the product reports over views of the four raw tables;
# each statement says what the job of the same name returns.
_LINES = f"enriched_sales AS ({ENRICHED_SALES_SQL})"

PRODUCT_REVENUE_SQL = f"""
WITH {_LINES},
descriptions AS (
  SELECT product_sku, product_description,
         ROW_NUMBER() OVER (PARTITION BY product_sku ORDER BY COUNT(*) DESC, product_description) AS r
  FROM enriched_sales WHERE product_description IS NOT NULL GROUP BY 1, 2),
per_sku AS (
  SELECT product_sku, SUM(quantity) AS units, COUNT(DISTINCT unique_transaction_id) AS orders,
         CAST(SUM(invoice_value) AS DECIMAL(38, 2)) AS revenue
  FROM enriched_sales GROUP BY 1),
total AS (SELECT SUM(invoice_value) AS t FROM enriched_sales)
SELECT p.product_sku, d.product_description AS description, units, orders, revenue,
       CAST(revenue AS DOUBLE) / CAST(t AS DOUBLE) AS revenue_share,
       RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM per_sku p CROSS JOIN total LEFT JOIN descriptions d ON d.product_sku = p.product_sku AND d.r = 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_LINES},
per_category AS (
  SELECT product_category, product_sku, CAST(SUM(invoice_value) AS DECIMAL(38, 2)) AS revenue
  FROM enriched_sales GROUP BY 1, 2 HAVING SUM(invoice_value) IS NOT NULL)
SELECT product_category, position, product_sku, revenue FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_sku) AS position
  FROM per_category)
WHERE position <= 5
"""

PRODUCT_REVENUE_PARETO_SQL = f"""
WITH revenue AS (SELECT product_sku, revenue FROM ({PRODUCT_REVENUE_SQL}) WHERE revenue IS NOT NULL),
running AS (
  SELECT product_sku, revenue,
         SUM(revenue) OVER (ORDER BY revenue DESC, product_sku ROWS UNBOUNDED PRECEDING) AS cum,
         SUM(revenue) OVER () AS total
  FROM revenue)
SELECT product_sku, revenue, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (cum - revenue) < 0.8 * total THEN 'A' WHEN (cum - revenue) < 0.95 * total THEN 'B' ELSE 'C' END
         AS abc_class
FROM running
"""

PRICE_HISTORY_SQL = """
WITH monthly AS (
  SELECT product_sku, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         MIN(avg_price) AS min_price, MAX(avg_price) AS max_price,
         CAST(SUM(quantity * avg_price) FILTER (WHERE quantity > 0) AS DOUBLE)
           / SUM(quantity) FILTER (WHERE quantity > 0) AS weighted_price
  FROM online_sales WHERE transaction_date IS NOT NULL AND avg_price IS NOT NULL GROUP BY 1, 2)
SELECT product_sku, month, min_price, max_price, weighted_price,
       COALESCE(min_price <> LAG(min_price) OVER (PARTITION BY product_sku ORDER BY month), false) AS changed
FROM monthly
"""
