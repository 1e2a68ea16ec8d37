"""Coupon reports: how offered coupons are used and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.functions.pricing import TOTAL, discount_amount, is_discounted
from shopscope.plans.sales import ENRICHED_SALES_SQL, ENRICHED_WITH_DISCOUNT_SQL, enriched_lines
from shopscope.session import tune
from shopscope.sources.tables import read_table


def coupon_effectiveness(lines_with_discount: DataFrame) -> DataFrame:
    offered = lines_with_discount.where(F.col("coupon_code").isNotNull())
    used = is_discounted()
    return offered.groupBy("coupon_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(used, 1)).alias("used_lines"),
        (F.count(F.when(used, 1)).cast("double") / F.count(F.lit(1))).alias("use_rate"),
        F.sum(F.when(used, F.col("invoice_value"))).cast(TOTAL).alias("revenue"),
        F.sum(F.when(used, discount_amount())).cast(TOTAL).alias("discount_given"),
    )


def coupon_status_mix(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("transaction_date").isNotNull())
    counts = dated.groupBy(month_start("transaction_date").alias("month"), "product_category", "coupon_status").agg(
        F.count(F.lit(1)).alias("lines")
    )
    # The window runs over the grouped counts, a handful of rows per group.
    group = Window.partitionBy("month", "product_category")
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(group))


def coupon_calendar_conflicts(coupons: DataFrame) -> DataFrame:
    grouped = coupons.groupBy("month", "product_category").agg(
        F.count(F.lit(1)).alias("coupons"),
        F.count(F.when(F.col("coupon_code").isNull(), 1)).alias("null_codes"),
        F.count(F.when(F.col("discount_pct").isNull(), 1)).alias("null_percents"),
    )
    return grouped.where((F.col("coupons") > 1) | (F.col("null_codes") > 0) | (F.col("null_percents") > 0))


# --- jobs: (spark, data_dir) -> DataFrame -------------------------------------------------


def coupon_effectiveness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupon_effectiveness(enriched_lines(spark, data_dir, keep_discount_pct=True))


def coupon_status_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupon_status_mix(enriched_lines(spark, data_dir))


def coupon_calendar_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return coupon_calendar_conflicts(read_table(spark, data_dir, "discount_coupon"))


# Reference SQL of the coupon reports over views of the four raw tables; each
# statement says what the job of the same name returns.

COUPON_EFFECTIVENESS_SQL = f"""
WITH lines AS (
  SELECT *, (coupon_status IS NULL OR coupon_status = 'Used') AS used
  FROM ({ENRICHED_WITH_DISCOUNT_SQL}) WHERE coupon_code IS NOT NULL)
SELECT coupon_code, COUNT(*) AS lines, COUNT(*) FILTER (WHERE used) AS used_lines,
       CAST(COUNT(*) FILTER (WHERE used) AS DOUBLE) / COUNT(*) AS use_rate,
       CAST(SUM(invoice_value) FILTER (WHERE used) AS DECIMAL(38, 2)) AS revenue,
       CAST(SUM(ROUND(quantity * avg_price * discount_pct * 0.01 * (1 + gst), 2)) FILTER (WHERE used)
            AS DECIMAL(38, 2)) AS discount_given
FROM lines GROUP BY coupon_code
"""

COUPON_STATUS_MIX_SQL = f"""
WITH enriched_sales AS ({ENRICHED_SALES_SQL}),
counted AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, product_category, coupon_status,
         COUNT(*) AS lines
  FROM enriched_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, product_category, coupon_status, lines,
       CAST(lines AS DOUBLE) / SUM(lines) OVER (PARTITION BY month, product_category) AS share
FROM counted
"""

COUPON_CALENDAR_CONFLICTS_SQL = """
SELECT month, product_category, COUNT(*) AS coupons,
       COUNT(*) FILTER (WHERE coupon_code IS NULL) AS null_codes,
       COUNT(*) FILTER (WHERE discount_pct IS NULL) AS null_percents
FROM discount_coupon GROUP BY month, product_category
HAVING COUNT(*) > 1 OR COUNT(*) FILTER (WHERE coupon_code IS NULL OR discount_pct IS NULL) > 0
"""
