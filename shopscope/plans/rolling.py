"""Customers and typical line values over any period, from stored daily summaries.

Distinct customers and medians of a period can't be added up from those of its
days. Sketches can: each day is reduced once to a sketch of its customers and a
sketch of its line values, and the sketches of a period are merged when someone
asks for it. The order lines are read once, whatever the number of periods, and a
new day adds one row to the stored table.

Customer counts are exact up to 16,384 customers and off by about 1% above. A
value quantile is a value of the data whose rank is off by less than 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.plans.sales import enriched_lines
from shopscope.sources.sinks import published

WINDOWS = (7, 30, 90)
# Customers counted exactly, as a power of two, and the size of a value sketch.
CUSTOMER_BITS = 14
VALUE_SIZE = 800


def daily_summaries(lines: DataFrame) -> DataFrame:
    """(day, lines, customers, line_values) per day with dated lines; the last two are sketches."""
    cents = (F.col("invoice_value") * 100).cast("long")
    return lines.where("transaction_date is not null").groupBy(F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_agg("customer_id", CUSTOMER_BITS).alias("customers"),
        F.kll_sketch_agg_bigint(cents, VALUE_SIZE).alias("line_values"),
    )


def every_day(summaries: DataFrame) -> DataFrame:
    """(day) for each calendar day from the first summary to the last."""
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    return ends.select(F.explode(F.sequence("first", "last")).alias("day"))


def period_activity(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """periods(first, last, ...) with lines, customers, median_value and p90_value of the days from first to last.

    A period without sales has 0 lines and customers and null values. Repeated
    periods give one row.
    """
    keys = periods.columns
    days = periods.distinct().withColumn("_day", F.explode(F.sequence("first", "last")))
    merged = days.join(summaries.withColumnRenamed("day", "_day"), "_day", "left").groupBy(*keys).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.theta_union_agg("customers", CUSTOMER_BITS).alias("_customers"),
        F.kll_merge_agg_bigint("line_values", VALUE_SIZE).alias("_values"),
    )
    priced = F.coalesce(F.kll_sketch_get_n_bigint("_values"), F.lit(0)) > 0

    def quantile(p: float):
        return F.when(priced, (F.kll_sketch_get_quantile_bigint("_values", F.lit(p)) / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)"))

    customers = F.coalesce(F.theta_sketch_estimate("_customers"), F.lit(0)).cast("long")
    return merged.select(*keys, "lines", customers.alias("customers"), quantile(0.5).alias("median_value"), quantile(0.9).alias("p90_value"))


def rolling_customer_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity over the last 7, 30 and 90 days, for every day; the summaries are written as the table daily_activity."""
    summaries = published(daily_summaries(enriched_lines(spark, data_dir)), "daily_activity")
    windows = every_day(summaries).withColumn("window_days", F.explode(F.array(*map(F.lit, WINDOWS))))
    periods = windows.select("day", "window_days", F.expr("date_sub(day, window_days - 1)").alias("first"), F.col("day").alias("last"))
    return period_activity(summaries, periods).drop("first", "last")
