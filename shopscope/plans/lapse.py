"""How long customers stay: survival curves from the first purchase, by gender.

A customer lapses when 90 days pass without a purchase. Customers who have not
lapsed by the end of the data are censored: they count as at risk for as long
as they have been observed, and never as lapsed. The share still active is the
product of the daily shares that stayed (the Kaplan-Meier estimate), so recent
customers neither raise nor lower the curve beyond the days they were seen.

Each customer is reduced to one row first. What is left per gender is one row
per day of the calendar, so the curves themselves are small at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.operators.joins import one_row
from shopscope.operators.materialize import materialize
from shopscope.plans.conformed import one_customer_row
from shopscope.session import tune
from shopscope.sources.tables import load_tables

LAPSE_DAYS = 90


def purchase_dates(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, transaction_date) of known customers, with their gender."""
    dates = sales.where("customer_id is not null and transaction_date is not null").select("customer_id", "transaction_date")
    # Without repeats, no account has more rows than the calendar has days, so the join needs no copies of the customers.
    return dates.distinct().join(one_customer_row(customers).select("customer_id", "gender"), "customer_id")


def lifetimes(dates: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Per customer: gender, days observed from the first purchase, and whether they end with a lapse."""
    following = F.lead("transaction_date").over(Window.partitionBy("customer_id").orderBy("transaction_date"))
    due = F.date_add("transaction_date", lapse_days)
    marked = dates.withColumn("_due", F.when(F.coalesce(following > due, F.lit(True)), due))
    end = one_row(dates.agg(F.max("transaction_date").alias("_end")))
    customers = marked.groupBy("customer_id").agg(
        F.first("gender").alias("gender"), F.min("transaction_date").alias("_first"), F.min("_due").alias("_lapse")
    )
    lapsed = F.col("_lapse") <= F.col("_end")
    return customers.crossJoin(end).select(
        "customer_id", "gender", F.datediff(F.when(lapsed, F.col("_lapse")).otherwise(F.col("_end")), "_first").alias("days"), lapsed.alias("lapsed")
    )


def survival_curves(lives: DataFrame) -> DataFrame:
    """Per gender and day on which someone lapsed: customers at risk, lapses, and the share still active after it."""
    daily = lives.groupBy("gender", "days").agg(F.count(F.lit(1)).alias("_customers"), F.count(F.when(F.col("lapsed"), 1)).alias("lapsed"))
    by_day = Window.partitionBy("gender").orderBy("days")
    at_risk = F.sum("_customers").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = daily.withColumn("at_risk", at_risk).where("lapsed > 0")
    stayed = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("gender", "days", "at_risk", "lapsed", stayed.alias("survival"))


def customer_lapse_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still active each day after their first purchase, by gender."""
    tune(spark)
    tables = load_tables(spark, data_dir)
    return survival_curves(lifetimes(materialize(purchase_dates(tables.online_sales, tables.customers_data), "purchase_dates")))


CUSTOMER_LAPSE_CURVES_SQL = """
WITH customers AS (
  SELECT customer_id, NULLIF(UPPER(SUBSTR(TRIM(gender), 1, 1)), '') AS gender,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY tenure_months DESC NULLS LAST, LOWER(TRIM(location)) NULLS LAST,
                            NULLIF(UPPER(SUBSTR(TRIM(gender), 1, 1)), '') NULLS LAST) AS nth
  FROM customers_data
), dates AS (
  SELECT DISTINCT s.customer_id, c.gender, s.transaction_date AS d
  FROM online_sales s JOIN customers c ON c.customer_id = s.customer_id AND c.nth = 1
  WHERE s.transaction_date IS NOT NULL
), gaps AS (
  SELECT *, LEAD(d) OVER (PARTITION BY customer_id ORDER BY d) AS next, (SELECT MAX(d) FROM dates) AS last_day FROM dates
), lives AS (
  SELECT customer_id, ANY_VALUE(gender) AS gender, MIN(d) AS first_day, ANY_VALUE(last_day) AS last_day,
         MIN(d + 90) FILTER (next IS NULL OR next > d + 90) AS lapse
  FROM gaps GROUP BY customer_id
), times AS (
  SELECT gender, lapse <= last_day AS lapsed, CAST(CASE WHEN lapse <= last_day THEN lapse ELSE last_day END - first_day AS INTEGER) AS days FROM lives
), risks AS (
  SELECT t.gender, t.days, COUNT(*) AS lapsed,
         (SELECT COUNT(*) FROM times r WHERE r.gender IS NOT DISTINCT FROM t.gender AND r.days >= t.days) AS at_risk
  FROM times t WHERE t.lapsed GROUP BY t.gender, t.days
)
SELECT gender, days, at_risk, lapsed, PRODUCT(1 - lapsed / at_risk) OVER (PARTITION BY gender ORDER BY days) AS survival FROM risks
"""
