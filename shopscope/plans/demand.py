"""Demand of every product over the next 28 days, adding up to categories and the total.

A product's past is cut into periods of 28 days, counted back from the forecast
date. Exponential smoothing follows the level of its sales: each period moves it
by a share of the surprise. How large that share should be is learned per
category, as the one that would have forecast the past periods best. Single
products are noisy, and a trend shows earlier in their sum, so each category is
smoothed as a whole too, and its products are scaled half of the way towards that
forecast. Categories and the total are then the sums of their products.

The same forecast is made for three earlier dates, beside what was sold, so its
error is known. Order lines are read once; all dates work on units per product and
day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize
from shopscope.plans.conformed import conform_sales
from shopscope.session import tune
from shopscope.sources.tables import load_tables

PERIOD_DAYS = 28
TESTED_PERIODS = 3
# Shares of a surprise that smoothing may take over; 0 keeps the mean of all periods.
SHARES = (0.0, 0.1, 0.2, 0.3, 0.5, 1.0)
PRODUCT = ["product_category", "product_sku"]


def daily_units(lines: DataFrame) -> DataFrame:
    """Units per product and day with sales."""
    sold = lines.where("transaction_date is not null and quantity > 0")
    return sold.groupBy(*PRODUCT, "transaction_date").agg(F.sum("quantity").alias("units"))


def _smoothed(periods: Column) -> Column:
    """Per share, the level after all periods and the sum of one-period forecast errors before."""

    def follow(share: Column) -> Column:
        def step(state: Column, units: Column) -> Column:
            surprise, seen = units - state["level"], state["seen"] + 1
            # Early periods weigh as in a mean, so the first one doesn't dominate.
            level = state["level"] + F.greatest(share, 1 / seen) * surprise
            return F.struct(level.alias("level"), F.when(seen > 1, state["error"] + F.abs(surprise)).otherwise(F.lit(0.0)).alias("error"), seen.alias("seen"))

        start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("error"), F.lit(0.0).alias("seen"))
        return F.aggregate(periods, start, step)

    return F.transform(F.array(*map(F.lit, SHARES)), follow)


def _series(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Per origin and keys, the smoothing results of the units per period, oldest first."""
    summed = periods.groupBy("origin", "count", *keys, "period").agg(F.sum("units").cast("double").alias("units"))
    found = summed.groupBy("origin", "count", *keys).agg(F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("units"))
    ordered = F.transform(F.sequence(F.col("count") - 1, F.lit(0)), lambda p: F.coalesce(F.try_element_at("units", p), F.lit(0.0)))
    return found.select("origin", *keys, _smoothed(ordered).alias("fits"))


def forecast_products(daily: DataFrame, first: dt.date, origins: list[dt.date]) -> DataFrame:
    """(origin, product_category, product_sku, forecast_units) for every product sold up to each origin."""
    age = F.datediff("origin", "transaction_date")
    counts = F.greatest(F.floor((F.datediff("origin", F.lit(first)) + 1) / PERIOD_DAYS), F.lit(1)).cast("int")
    past = daily.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where(age >= 0)
    periods = past.select("origin", *PRODUCT, "units", F.floor(age / PERIOD_DAYS).cast("int").alias("period"), counts.alias("count"))
    # Days before the first whole period take no part, but their products do.
    whole = periods.withColumn("units", F.when(F.col("period") < F.col("count"), F.col("units")).otherwise(0)).withColumn(
        "period", F.least("period", F.col("count") - 1)
    )
    products = materialize(_series(whole, PRODUCT), "product_levels")
    category = ["origin", "product_category"]

    def best(errors: list[Column]) -> Column:
        """Place of the smallest error, from 1; of equal ones, the steadier forecast."""
        return F.array_position(F.array(*errors), F.array_min(F.array(*errors))).cast("int")

    chosen = products.groupBy(*category).agg(*[F.sum(F.col("fits")[i]["error"]).alias(f"e{i}") for i in range(len(SHARES))])
    chosen = chosen.select(*category, best([F.col(f"e{i}") for i in range(len(SHARES))]).alias("share"))
    levels = _series(whole, ["product_category"])
    own = F.element_at("fits", best([F.col("fits")[i]["error"] for i in range(len(SHARES))]))["level"]
    single = materialize(products.join(chosen, category).select(*category, "product_sku", F.element_at("fits", F.col("share"))["level"].alias("level")), "product_forecasts")
    sums = single.groupBy(*category).agg(F.sum("level").alias("sum")).join(levels.select(*category, own.alias("whole")), category)
    scale = F.when((F.col("sum") > 0) & (F.col("whole") > 0), F.sqrt(F.col("whole") / F.col("sum"))).otherwise(1.0)
    return single.join(sums, category).select(*category, "product_sku", F.greatest(F.col("level") * scale, F.lit(0.0)).alias("forecast_units"))


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Forecast, previous and actual units per origin, for products, categories and the total."""
    daily = materialize(daily_units(lines), "daily_units")
    first, latest = daily.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    first, latest = first or dt.date(1970, 1, 1), latest or dt.date(1970, 1, 1)
    origins = [latest - dt.timedelta(PERIOD_DAYS * i) for i in range(TESTED_PERIODS + 1)]
    ahead = F.datediff("transaction_date", "origin")
    seen = daily.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where(ahead <= PERIOD_DAYS)

    def units(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0)).cast("long")

    known = seen.groupBy("origin", *PRODUCT).agg(
        units((ahead <= 0) & (ahead > -PERIOD_DAYS)).alias("previous_units"), units(ahead > 0).alias("_after")
    )
    actual = F.when(F.col("origin") < F.lit(latest), F.col("_after")).alias("actual_units")
    # Products first sold after an origin have no forecast for it.
    rows = forecast_products(daily, first, origins).join(known, ["origin", *PRODUCT])
    rows = materialize(rows.select("origin", *PRODUCT, "previous_units", actual, "forecast_units"), "demand")
    values = ["previous_units", "actual_units", "forecast_units"]
    sums = [F.sum(v).alias(v) for v in values]
    none = F.lit(None).cast("string")
    categories = rows.groupBy("origin", "product_category").agg(*sums).withColumn("product_sku", none)
    total = rows.groupBy("origin").agg(*sums).withColumn("product_category", none).withColumn("product_sku", none)
    levels = {"product": rows, "category": categories, "total": total}
    parts = [table.select("origin", F.lit(level).alias("level"), *PRODUCT, *values) for level, table in levels.items()]
    return parts[0].union(parts[1]).union(parts[2])


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product expected in the next 28 days, and in three earlier periods beside what was sold."""
    tune(spark)
    return demand_forecast(conform_sales(load_tables(spark, data_dir))[0])
