"""Data quality checks on the raw tables.

These find the rows the priced analyses drop or multiply (orphans, repeated
customer ids, duplicate deliveries, unpriced lines) and the text variants
that make equality joins miss. All are grouped aggregates with map-side
combining; none collects a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.functions.pricing import is_discounted
from shopscope.plans.sales import ENRICHED_WITH_DISCOUNT_SQL, enriched_lines
from shopscope.session import tune
from shopscope.sources.schemas import SCHEMAS, SALES_COLUMNS
from shopscope.sources.sinks import published
from shopscope.sources.tables import load_tables, read_table

LINE_IDENTITY = [c for c in SALES_COLUMNS if c != "ingested_at"]


def orphan_sales_lines(sales: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.select("customer_id").distinct()
    orphans = sales.join(known, "customer_id", "left_anti")
    reason = F.when(F.col("customer_id").isNull(), F.lit("null customer")).otherwise(F.lit("unknown customer"))
    return orphans.select(*SALES_COLUMNS, reason.alias("reason"))


def unpriced_lines(lines_with_discount: DataFrame) -> DataFrame:
    missing = lines_with_discount.where(F.col("invoice_value").isNull())
    cause = (
        F.when(F.col("gst").isNull(), F.lit("no tax rate"))
        .when(is_discounted() & F.col("discount_pct").isNull(), F.lit("no discount percent"))
        .when(F.col("quantity").isNull(), F.lit("missing quantity"))
        .when(F.col("avg_price").isNull(), F.lit("missing price"))
        .when(F.col("delivery_charges").isNull(), F.lit("missing delivery"))
    )
    return missing.groupBy("product_category", cause.alias("cause")).agg(F.count(F.lit(1)).alias("lines"))


def delivery_groups(sales: DataFrame) -> DataFrame:
    """Rows equal in every column but ingested_at, nulls equal, text exact.

    Nearly all lines differ, so combining them before a shuffle saves nothing.
    They are placed by these columns first; the counts of rows and of distinct
    arrivals then need no shuffle of their own.
    """
    return sales.repartition(*LINE_IDENTITY).groupBy(*LINE_IDENTITY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("ingested_at").alias("distinct_arrivals"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    groups = delivery_groups(sales).where(F.col("copies") > 1)
    return groups.select(
        *LINE_IDENTITY,
        F.col("first_ingested_at").alias("ingested_at"),
        "copies",
        "distinct_arrivals",
        "first_ingested_at",
        "last_ingested_at",
    )


def dedupe_sales_lines(sales: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per delivered line: the first arrival, with the copy count.

    Columns in `carried` are kept; they must be equal in all copies of a line.
    """
    groups = sales.groupBy(*LINE_IDENTITY, *carried).agg(
        F.min("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("copies")
    )
    return groups.select(*SALES_COLUMNS, *carried, "copies")


def delay_days() -> F.Column:
    """Whole days from 00:00 UTC of transaction_date to ingested_at, rounded down."""
    micros = F.unix_micros("ingested_at") - F.unix_date("transaction_date").cast("long") * F.lit(86_400_000_000)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def late_arriving_lines(sales: DataFrame, late_after_days: int = 2) -> DataFrame:
    dated = sales.where(F.col("transaction_date").isNotNull()).withColumn("_delay", delay_days())
    late = dated.where(F.col("_delay") > late_after_days)
    band = F.when(F.col("_delay") <= 7, F.lit("3-7")).when(F.col("_delay") <= 30, F.lit("8-30")).otherwise(F.lit("31+"))
    return late.groupBy(month_start("transaction_date").alias("month"), band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id", "transaction_id").alias("orders"),
    )


def sku_description_conflicts(sales: DataFrame) -> DataFrame:
    pairs = (
        sales.where(F.col("product_description").isNotNull())
        .groupBy("product_sku", "product_description")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    by_sku = (
        pairs.groupBy("product_sku")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("lines"))
        .where(F.col("variants") > 1)
        .select(F.lit("sku").alias("kind"), F.col("product_sku").alias("value"), "variants", "lines")
    )
    by_description = (
        pairs.groupBy("product_description")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("lines"))
        .where(F.col("variants") > 1)
        .select(F.lit("description").alias("kind"), F.col("product_description").alias("value"), "variants", "lines")
    )
    return by_sku.unionByName(by_description).select(
        "kind", "value", F.col("variants").cast("long"), F.col("lines").cast("long")
    )


def customer_key_conflicts(customers: DataFrame) -> DataFrame:
    """Ids with several rows; only those ids reach the distinct counts."""
    repeated = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    rows = customers.join(repeated, "customer_id", "inner")
    return rows.groupBy("customer_id").agg(
        F.first("rows").alias("rows"),
        F.count_distinct(F.struct("gender", "location", "tenure_months")).alias("distinct_rows"),
        F.count_distinct("gender").alias("genders"),
        F.count_distinct("location").alias("locations"),
    )


def _normal(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def text_variants(df: DataFrame, table: str, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    with_normal = counts.withColumn("normal", _normal(F.col("raw_value")))
    spellings = Window.partitionBy("normal")
    return (
        with_normal.withColumn("_spellings", F.count(F.lit(1)).over(spellings))
        .where(F.col("_spellings") > 1)
        .select(F.lit(f"{table}.{column}").alias("column_name"), "raw_value", "normal", "rows")
    )


def text_variant_profile(sales: DataFrame, customers: DataFrame) -> DataFrame:
    parts = [
        text_variants(sales, "online_sales", "coupon_status"),
        text_variants(sales, "online_sales", "product_category"),
        text_variants(customers, "customers_data", "gender"),
        text_variants(customers, "customers_data", "location"),
    ]
    return reduce(DataFrame.unionByName, parts)


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """rows, nulls and distinct non-null values of each column.

    Each column gets its own grouped aggregate, so the Parquet scan of each
    branch reads that one column and no row is copied once per column.
    """
    parts = []
    for column in df.columns:
        per_value = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_value.agg(
                F.sum("_n").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
                F.count("_v").alias("distinct_values"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.col("nulls").cast("long"),
                F.col("distinct_values").cast("long"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# --- jobs: (spark, data_dir) -> DataFrame -------------------------------------------------


def orphan_sales_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    found = orphan_sales_lines(read_table(spark, data_dir, "online_sales"), read_table(spark, data_dir, "customers_data"))
    return published(found, "orphan_sales_lines")


def unpriced_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpriced_lines(enriched_lines(spark, data_dir, keep_discount_pct=True))


def duplicate_sales_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return duplicate_sales_lines(read_table(spark, data_dir, "online_sales"))


def dedupe_sales_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return published(dedupe_sales_lines(read_table(spark, data_dir, "online_sales")), "deduplicated_sales_lines")


def late_arriving_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return late_arriving_lines(read_table(spark, data_dir, "online_sales"))


def sku_description_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return sku_description_conflicts(read_table(spark, data_dir, "online_sales"))


def customer_key_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return customer_key_conflicts(read_table(spark, data_dir, "customers_data"))


def text_variant_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return text_variant_profile(read_table(spark, data_dir, "online_sales"), read_table(spark, data_dir, "customers_data"))


def column_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    t = load_tables(spark, data_dir)
    parts = [
        column_profile(t.online_sales, "online_sales"),
        column_profile(t.tax_amount, "tax_amount"),
        column_profile(t.discount_coupon, "discount_coupon"),
        column_profile(t.customers_data, "customers_data"),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL of the data-quality reports over views of the four raw
# tables; each statement says what the job of the same name returns.
ORPHAN_SALES_LINES_SQL = """
SELECT s.*, CASE WHEN s.customer_id IS NULL THEN 'null customer' ELSE 'unknown customer' END AS reason
FROM online_sales s
WHERE s.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers_data c WHERE c.customer_id = s.customer_id)
"""

UNPRICED_LINES_SQL = f"""
SELECT product_category,
       CASE WHEN gst IS NULL THEN 'no tax rate'
            WHEN coupon_code IS NOT NULL AND (coupon_status IS NULL OR coupon_status = 'Used')
                 AND discount_pct IS NULL THEN 'no discount percent'
            WHEN quantity IS NULL THEN 'missing quantity'
            WHEN avg_price IS NULL THEN 'missing price'
            WHEN delivery_charges IS NULL THEN 'missing delivery' END AS cause,
       COUNT(*) AS lines
FROM ({ENRICHED_WITH_DISCOUNT_SQL}) WHERE invoice_value IS NULL GROUP BY 1, 2
"""

LATE_ARRIVING_LINES_SQL = """
WITH delays AS (
  SELECT *, CAST(floor((epoch(ingested_at) - epoch(CAST(transaction_date AS TIMESTAMP))) / 86400) AS BIGINT) AS d
  FROM online_sales WHERE transaction_date IS NOT NULL)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CASE WHEN d <= 7 THEN '3-7' WHEN d <= 30 THEN '8-30' ELSE '31+' END AS delay_band,
       COUNT(*) AS lines,
       COUNT(DISTINCT CAST(customer_id AS VARCHAR) || '-' || CAST(transaction_id AS VARCHAR)) AS orders
FROM delays WHERE d > 2 GROUP BY 1, 2
"""

SKU_DESCRIPTION_CONFLICTS_SQL = """
WITH described AS (SELECT * FROM online_sales WHERE product_description IS NOT NULL)
SELECT 'sku' AS kind, product_sku AS value, COUNT(DISTINCT product_description) AS variants, COUNT(*) AS lines
FROM described GROUP BY product_sku HAVING COUNT(DISTINCT product_description) > 1
UNION ALL
SELECT 'description', product_description, COUNT(DISTINCT product_sku), COUNT(*)
FROM described GROUP BY product_description HAVING COUNT(DISTINCT product_sku) > 1
"""

_IDENTITY = (
    "customer_id, transaction_id, transaction_date, product_sku, product_description, product_category, "
    "quantity, avg_price, delivery_charges, coupon_status"
)

DUPLICATE_SALES_LINES_SQL = f"""
SELECT {_IDENTITY}, MIN(ingested_at) AS ingested_at, COUNT(*) AS copies,
       COUNT(DISTINCT ingested_at) AS distinct_arrivals, MIN(ingested_at) AS first_ingested_at,
       MAX(ingested_at) AS last_ingested_at
FROM online_sales GROUP BY ALL HAVING COUNT(*) > 1
"""

DEDUPE_SALES_LINES_SQL = f"""
SELECT {_IDENTITY}, MIN(ingested_at) AS ingested_at, COUNT(*) AS copies
FROM online_sales GROUP BY ALL
"""

CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT customer_id, COUNT(*) AS rows,
       COUNT(DISTINCT {'g': gender, 'l': location, 't': tenure_months}) AS distinct_rows,
       COUNT(DISTINCT gender) AS genders, COUNT(DISTINCT location) AS locations
FROM customers_data GROUP BY customer_id HAVING COUNT(*) > 1
"""

TEXT_VARIANT_PROFILE_SQL = """
WITH raw AS (
  SELECT 'online_sales.coupon_status' AS column_name, coupon_status AS raw_value, COUNT(*) AS rows
  FROM online_sales WHERE coupon_status IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'online_sales.product_category', product_category, COUNT(*)
  FROM online_sales WHERE product_category IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'customers_data.gender', gender, COUNT(*) FROM customers_data WHERE gender IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'customers_data.location', location, COUNT(*) FROM customers_data WHERE location IS NOT NULL GROUP BY 2),
normal AS (SELECT *, lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS normal FROM raw)
SELECT column_name, raw_value, normal, rows FROM normal
QUALIFY COUNT(*) OVER (PARTITION BY column_name, normal) > 1
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS rows, "
    f"COUNT(*) - COUNT({field.name}) AS nulls, COUNT(DISTINCT {field.name}) AS distinct_values FROM {table}"
    for table, schema in SCHEMAS.items()
    for field in schema.fields
)
