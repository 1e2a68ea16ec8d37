"""Purchase days and spend of the next 90 days, learned from earlier dates.

Customers who were equally active, who last bought equally long ago and who are
equally new tend to go on in the same way. The forecast looks back from three
earlier dates, whose next 90 days are already known, and measures for each such
group how many purchase days followed per purchase day before. These rates hold
the current trend and season of the whole shop, lapsed customers included, which
a model of each customer's steady rate misses. A group with little data leans
towards the rate of all customers with the same activity. Spend is the forecast
of days times the customer's recent spend per purchase day.

The history is reduced to one row per customer and purchase day. All dates are
then looked back from in one aggregation, and the rates are a table whose size
is fixed by the groups, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize
from shopscope.plans.sales import enriched_lines

HORIZON_DAYS = 90
RECENT_DAYS = 180
NEW_DAYS = 45
# Days before the forecast date from which rates are learned; each horizon ends by the forecast date.
LOOK_BACK = (90, 120, 150)
# Purchase days that the rate of an activity level weighs in each of its groups.
PRIOR_DAYS = 50.0
# Days since the last purchase that separate groups.
_PAUSES = (7, 15, 30, 60, 90, 180)


def _activity(days: DataFrame, origins: list[dt.date]) -> DataFrame:
    """Per origin and customer with a purchase by then: activity before the origin, purchase days and spend after it."""
    date, origin = F.col("transaction_date"), F.col("origin")
    seen = days.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where(date <= F.date_add(origin, HORIZON_DAYS))
    past, after = date <= origin, date > origin

    def within(length: int) -> Column:
        return past & (date > F.date_sub(origin, length))

    rows = seen.groupBy("origin", "customer_id").agg(
        F.count(F.when(past, 1)).alias("past_days"),
        F.count(F.when(within(HORIZON_DAYS), 1)).alias("active_days"),
        F.datediff("origin", F.max(F.when(past, date))).alias("pause"),
        F.datediff("origin", F.min(F.when(past, date))).alias("age"),
        F.avg(F.when(within(RECENT_DAYS), F.col("spend"))).cast("double").alias("recent_spend"),
        F.avg(F.when(past, F.col("spend"))).cast("double").alias("past_spend"),
        F.count(F.when(after, 1)).alias("actual_days"),
        F.coalesce(F.sum(F.when(after, F.col("spend"))), F.lit(0)).cast("decimal(38,2)").alias("actual_spend"),
    )
    level = F.ceil(F.log2(F.col("active_days") + 1)).cast("int")
    pause = sum(((F.col("pause") > p).cast("int") for p in _PAUSES), F.lit(0))
    return rows.where("past_days > 0").select(
        "*", (F.col("active_days") + 0.5).alias("base"), level.alias("level"), pause.alias("paused"), (F.col("age") < NEW_DAYS).alias("new")
    )


def _rates(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchase days that followed per purchase day before, by group and by activity level."""
    sums = [F.sum("actual_days").alias("followed"), F.sum("base").alias("before")]
    groups = known.groupBy("level", "paused", "new").agg(*sums)
    levels = known.groupBy("level").agg((F.sum("actual_days") / F.sum("base")).alias("level_rate"))
    return groups, levels


def forecast_purchases(lines: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Per customer with a purchase up to cutoff: past days, and forecast and actual days and spend of the 90 days after it.

    Without a cutoff it is 90 days before the latest purchase. Forecasts use only
    lines dated up to the cutoff. Where no earlier date has customers of the same
    activity, the purchase days of the last 90 days are expected again.
    """
    dated = lines.where("transaction_date is not null")
    days = materialize(dated.groupBy("customer_id", "transaction_date").agg(F.sum("invoice_value").alias("spend")), "purchase_days")
    if cutoff is None:
        latest = days.agg(F.max("transaction_date")).first()[0] or dt.date(1970, 1, 1)
        cutoff = latest - dt.timedelta(HORIZON_DAYS)
    origins = [cutoff, *(cutoff - dt.timedelta(back) for back in LOOK_BACK)]
    activity = materialize(_activity(days, origins), "activity")
    now, known = activity.where(F.col("origin") == F.lit(cutoff)), activity.where(F.col("origin") < F.lit(cutoff))
    groups, levels = _rates(known)
    typical = F.broadcast(now.agg(F.avg("past_spend").alias("typical_spend")))
    level_rate = F.coalesce("level_rate", F.lit(1.0))
    rate = (F.coalesce("followed", F.lit(0)) + PRIOR_DAYS * level_rate) / (F.coalesce("before", F.lit(0)) + PRIOR_DAYS)
    # Both tables have a few rows per activity level, so they are small at any size of the data.
    rated = now.join(F.broadcast(levels), "level", "left").join(F.broadcast(groups), ["level", "paused", "new"], "left").crossJoin(typical)
    forecast = rated.withColumn("forecast_days", F.least(F.col("base") * rate, F.lit(float(HORIZON_DAYS))))
    spend = F.coalesce("recent_spend", "past_spend", "typical_spend", F.lit(0.0))
    return forecast.select(
        "customer_id", "past_days", "actual_days", "actual_spend", "forecast_days", (F.col("forecast_days") * spend).alias("forecast_spend")
    )


def purchase_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the last 90 days of the data beside what happened."""
    return forecast_purchases(enriched_lines(spark, data_dir))
