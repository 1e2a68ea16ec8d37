"""Monthly cohorts: first-purchase month, retention counts and value per member.

Every cohort analysis first reduces priced lines to one row per customer,
attribute and calendar month, with map-side partial aggregation. Only those
few rows per customer reach the per-customer window that finds the first
month, so a customer with millions of lines costs no more than one with ten.
The month-offset matrix is then built with plain conditional aggregates: no
distinct counts, no pivot, and no join of an aggregate back to its input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_offset, month_start
from shopscope.plans.sales import ENRICHED_SALES_SQL, enriched_lines, written_lines

PERIODS = 12


def retention_column(k: int) -> str:
    """month_0, month1, month2 ... as the retention matrix names them."""
    return "month_0" if k == 0 else f"month{k}"


def clv_column(k: int) -> str:
    """month_0, month1, month_2 ... as the value matrix names them."""
    return f"month{k}" if k == 1 else f"month_{k}"


def customer_months(lines: DataFrame, by: Sequence[str] = (), with_revenue: bool = False) -> DataFrame:
    """One row per (customer_id, *by, month), month null for undated lines."""
    aggs = [F.sum("invoice_value").alias("revenue")] if with_revenue else [F.count(F.lit(1)).alias("lines")]
    return lines.groupBy("customer_id", *by, month_start("transaction_date").alias("month")).agg(*aggs)


def with_start_month(cm: DataFrame, cohort_keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Adds start_month, the earliest month over the cohort member's rows, and offset."""
    member = Window.partitionBy(*cohort_keys)
    return cm.withColumn("start_month", F.min("month").over(member)).withColumn(
        "offset", month_offset("month", "start_month")
    )


def cohort_activity(lines: DataFrame, by: str = "gender", periods: int = PERIODS) -> DataFrame:
    """Customers of each (start month, attribute) active k calendar months later.

    The start month is taken over all of a customer's lines; activity counts
    lines carrying the group's attribute value. Months beyond the horizon are
    ignored; a month without buyers counts 0.
    """
    members = retention_members(customer_months(lines, [by]), by, periods)
    cells = [F.sum(active_bit(k)).cast("long").alias(retention_column(k)) for k in range(periods)]
    return members.groupBy(F.col("start_month").alias("cohorts_month"), by).agg(
        F.count(F.lit(1)).alias("number_of_customers"), *cells
    )


def retention_members(cm: DataFrame, by: str = "gender", periods: int = PERIODS) -> DataFrame:
    """One row per (customer_id, attribute) from its (customer_id, attribute, month) rows.

    start_month is the customer's earliest month over all its rows; bit k of
    mask is set when the customer has a row of that attribute k months later.
    """
    if not 1 <= periods <= 63:
        raise ValueError("periods must be between 1 and 63")
    cm = with_start_month(cm)
    in_horizon = (F.col("offset") >= 0) & (F.col("offset") < periods)
    return cm.groupBy("customer_id", by, "start_month").agg(
        F.bit_or(F.when(in_horizon, F.expr("shiftleft(CAST(1 AS BIGINT), offset)")).otherwise(F.lit(0).cast("long"))).alias(
            "mask"
        )
    )


def active_bit(k: int) -> F.Column:
    """1 when the member was active k months after its start month, else 0."""
    return F.shiftright(F.col("mask"), k).bitwiseAND(F.lit(1))


def cohort_retention(lines: DataFrame, by: str = "gender", periods: int = PERIODS) -> DataFrame:
    return cohort_activity(lines, by, periods).orderBy("cohorts_month", by)


def cohort_value(lines: DataFrame, by: Sequence[str] = (), periods: int = PERIODS) -> DataFrame:
    """Revenue per initial cohort member at each month offset, unrounded.

    Cohorts are formed within each value of `by`, so start months, sizes and
    revenue all come from the rows of that value.
    """
    by = list(by)
    cm = with_start_month(customer_months(lines, by, with_revenue=True), ["customer_id", *by])
    per_member = cm.groupBy("customer_id", *by, "start_month").agg(
        *[F.sum(F.when(F.col("offset") == k, F.col("revenue"))).alias(f"_r{k}") for k in range(periods)]
    )
    size = F.count(F.lit(1))
    return per_member.groupBy(*by, F.col("start_month").alias("cohorts_month")).agg(
        size.alias("nr_of_customers"),
        *[(F.sum(f"_r{k}").cast("double") / size).alias(clv_column(k)) for k in range(periods)],
    )


def cohort_clv(lines: DataFrame, gender: str | None = None, periods: int = PERIODS) -> DataFrame:
    """Value per cohort member; with gender, only that gender's lines count."""
    if gender is not None:
        lines = lines.where(F.col("gender") == F.lit(gender))
    return cohort_value(lines, (), periods).orderBy("cohorts_month")


def cohort_clv_by_gender(lines: DataFrame, periods: int = PERIODS) -> DataFrame:
    return cohort_value(lines, ["gender"], periods)


def cohort_assignment(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return lines.groupBy("customer_id", *by).agg(month_start(F.min("transaction_date")).alias("start_month"))


def cohort_sizes(lines: DataFrame) -> DataFrame:
    per_gender = (
        cohort_assignment(lines, ["gender"])
        .groupBy("start_month", "gender")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("start_month", F.lit("gender").alias("gender_scope"), "gender", "customers")
    )
    overall = (
        cohort_assignment(lines)
        .groupBy("start_month")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("start_month", F.lit("all").alias("gender_scope"), F.lit(None).cast("string").alias("gender"), "customers")
    )
    return per_gender.unionByName(overall)


def _long_form(wide: DataFrame, keys: Sequence[str], names, value: str, periods: int) -> DataFrame:
    cells = F.array(
        *[F.struct(F.lit(k).alias("month_offset"), F.col(names(k)).alias(value)) for k in range(periods)]
    )
    return wide.select(*keys, F.explode(cells).alias("_cell")).select(*keys, "_cell.month_offset", f"_cell.{value}")


def retention_rates(lines: DataFrame, periods: int = PERIODS) -> DataFrame:
    wide = cohort_activity(lines, "gender", periods).where(F.col("cohorts_month").isNotNull())
    long = _long_form(
        wide.withColumnRenamed("number_of_customers", "cohort_customers"),
        ["cohorts_month", "gender", "cohort_customers"],
        retention_column,
        "active_customers",
        periods,
    )
    return long.select(
        "cohorts_month",
        "gender",
        F.col("month_offset").cast("int"),
        "cohort_customers",
        "active_customers",
        (F.col("active_customers").cast("double") / F.col("cohort_customers")).alias("retention_rate"),
    )


def cumulative_clv_by_gender(lines: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Running value per member; the running sums are column expressions on the
    wide row, so no window or extra shuffle is needed."""
    wide = cohort_clv_by_gender(lines, periods).where(F.col("cohorts_month").isNotNull())
    month_values = [F.coalesce(F.col(clv_column(k)), F.lit(0.0)) for k in range(periods)]
    running = []
    acc = None
    for v in month_values:
        acc = v if acc is None else acc + v
        running.append(acc)
    cells = F.array(
        *[
            F.struct(
                F.lit(k).alias("month_offset"),
                month_values[k].alias("month_value"),
                running[k].alias("cumulative_value"),
            )
            for k in range(periods)
        ]
    )
    return wide.select("gender", "cohorts_month", F.col("nr_of_customers").alias("cohort_customers"), F.explode(cells).alias("_c")).select(
        "gender",
        "cohorts_month",
        F.col("_c.month_offset").cast("int").alias("month_offset"),
        "cohort_customers",
        "_c.month_value",
        "_c.cumulative_value",
    )


def customer_monthly_activity(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("transaction_date").isNotNull())
    return dated.groupBy("customer_id", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("unique_transaction_id").alias("orders"),
        F.sum("invoice_value").cast("decimal(38,2)").alias("revenue"),
    )


def new_vs_returning_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per month from customers in their first month and from all others."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    activity = customer_monthly_activity(lines).withColumn("start_month", first_month)
    buyer_type = F.when(F.col("month") == F.col("start_month"), F.lit("new")).otherwise(F.lit("returning"))
    return activity.groupBy("month", buyer_type.alias("buyer_type")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    """Share of each cohort that orders twice, and the lower median wait.

    The wait runs from a customer's earliest to its second-earliest distinct
    order date (an order's date being its earliest line date); it is 0 for a
    repeat customer whose orders all share one date. Only the two earliest
    dates of each customer pass the ranking window; the rank filter lets
    Spark cut each customer to two rows before the shuffle.
    """
    starts = cohort_assignment(lines).where(F.col("start_month").isNotNull())
    orders = (
        lines.where(F.col("unique_transaction_id").isNotNull())
        .groupBy("customer_id", "unique_transaction_id")
        .agg(F.min("transaction_date").alias("order_date"))
    )
    order_counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    first_two = (
        orders.where(F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("_rank", F.row_number().over(by_date))
        .where(F.col("_rank") <= 2)
        .groupBy("customer_id")
        .agg(
            F.datediff(
                F.max(F.when(F.col("_rank") == 2, F.col("order_date"))),
                F.max(F.when(F.col("_rank") == 1, F.col("order_date"))),
            )
            .cast("long")
            .alias("days_to_second")
        )
    )
    per_customer = (
        starts.join(order_counts, "customer_id", "left")
        .join(first_two, "customer_id", "left")
        .withColumn("is_repeat", F.coalesce(F.col("orders"), F.lit(0)) >= 2)
        .withColumn("days_to_second", F.coalesce(F.col("days_to_second"), F.lit(0).cast("long")))
    )
    return per_customer.groupBy("start_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_repeat"), 1)).alias("repeat_customers"),
        (F.count(F.when(F.col("is_repeat"), 1)).cast("double") / F.count(F.lit(1))).alias("repeat_rate"),
        F.expr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN is_repeat THEN days_to_second END)"
        )
        .cast("long")
        .alias("median_days_to_second"),
    )


def inter_purchase_days(lines: DataFrame) -> DataFrame:
    """Gaps between a customer's distinct purchase days.

    Purchase days are reduced per customer first; the gap window then sees at
    most one row per customer and day.
    """
    days = lines.select("customer_id", "transaction_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    gaps = days.withColumn("_gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    stats = gaps.groupBy("customer_id").agg(
        F.count("transaction_date").alias("purchase_days"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").cast("long").alias("max_gap_days"),
    )
    return stats.select(
        "customer_id",
        F.col("purchase_days").cast("long").alias("purchase_days"),
        F.greatest(F.col("purchase_days") - 1, F.lit(0)).cast("long").alias("gaps"),
        "mean_gap_days",
        "max_gap_days",
    )


# --- jobs: (spark, data_dir) -> DataFrame -------------------------------------------------


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(enriched_lines(spark, data_dir), "gender")


def cohort_retention_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(enriched_lines(spark, data_dir), "location")


def cohort_clv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_clv(enriched_lines(spark, data_dir))


def cohort_clv_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_clv_by_gender(enriched_lines(spark, data_dir))


def cohort_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_assignment(enriched_lines(spark, data_dir))


def cohort_assignment_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_assignment(enriched_lines(spark, data_dir), ["gender"])


def cohort_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_sizes(enriched_lines(spark, data_dir))


def retention_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_rates(enriched_lines(spark, data_dir))


def cumulative_clv_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_clv_by_gender(enriched_lines(spark, data_dir))


def customer_monthly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_monthly_activity(enriched_lines(spark, data_dir))


def new_vs_returning_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_returning_revenue(enriched_lines(spark, data_dir))


def repeat_purchase_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["customer_id", "unique_transaction_id", "transaction_date"]
    return repeat_purchase_rate(written_lines(spark, data_dir, columns))


def inter_purchase_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inter_purchase_days(enriched_lines(spark, data_dir))


# Reference SQL of the cohort matrices over views of the four raw tables; each
# statement says what the job of the same name returns.
_LINES = f"enriched_sales AS ({ENRICHED_SALES_SQL})"

COHORT_RETENTION_SQL = f"""
WITH {_LINES},
starts AS (SELECT customer_id, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS start_month
           FROM enriched_sales GROUP BY customer_id),
act AS (SELECT e.customer_id, e.gender, s.start_month,
               date_diff('month', s.start_month, CAST(date_trunc('month', e.transaction_date) AS DATE)) AS k
        FROM enriched_sales e JOIN starts s USING (customer_id))
SELECT start_month AS cohorts_month, gender, COUNT(DISTINCT customer_id) AS number_of_customers,
       COUNT(DISTINCT CASE WHEN k = 0 THEN customer_id END) AS month_0,
       COUNT(DISTINCT CASE WHEN k = 1 THEN customer_id END) AS month1,
       COUNT(DISTINCT CASE WHEN k = 2 THEN customer_id END) AS month2,
       COUNT(DISTINCT CASE WHEN k = 3 THEN customer_id END) AS month3,
       COUNT(DISTINCT CASE WHEN k = 4 THEN customer_id END) AS month4,
       COUNT(DISTINCT CASE WHEN k = 5 THEN customer_id END) AS month5,
       COUNT(DISTINCT CASE WHEN k = 6 THEN customer_id END) AS month6,
       COUNT(DISTINCT CASE WHEN k = 7 THEN customer_id END) AS month7,
       COUNT(DISTINCT CASE WHEN k = 8 THEN customer_id END) AS month8,
       COUNT(DISTINCT CASE WHEN k = 9 THEN customer_id END) AS month9,
       COUNT(DISTINCT CASE WHEN k = 10 THEN customer_id END) AS month10,
       COUNT(DISTINCT CASE WHEN k = 11 THEN customer_id END) AS month11
FROM act GROUP BY start_month, gender
"""

COHORT_CLV_SQL = f"""
WITH {_LINES},
starts AS (SELECT customer_id, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS start_month
           FROM enriched_sales GROUP BY customer_id),
act AS (SELECT e.customer_id, e.invoice_value, s.start_month,
               date_diff('month', s.start_month, CAST(date_trunc('month', e.transaction_date) AS DATE)) AS k
        FROM enriched_sales e JOIN starts s USING (customer_id))
SELECT start_month AS cohorts_month, COUNT(DISTINCT customer_id) AS nr_of_customers,
       CAST(SUM(CASE WHEN k = 0 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_0,
       CAST(SUM(CASE WHEN k = 1 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month1,
       CAST(SUM(CASE WHEN k = 2 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_2,
       CAST(SUM(CASE WHEN k = 3 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_3,
       CAST(SUM(CASE WHEN k = 4 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_4,
       CAST(SUM(CASE WHEN k = 5 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_5,
       CAST(SUM(CASE WHEN k = 6 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_6,
       CAST(SUM(CASE WHEN k = 7 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_7,
       CAST(SUM(CASE WHEN k = 8 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_8,
       CAST(SUM(CASE WHEN k = 9 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_9,
       CAST(SUM(CASE WHEN k = 10 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_10,
       CAST(SUM(CASE WHEN k = 11 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_11
FROM act GROUP BY start_month
"""

COHORT_CLV_BY_GENDER_SQL = f"""
WITH {_LINES},
starts AS (SELECT customer_id, gender, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS start_month
           FROM enriched_sales GROUP BY customer_id, gender),
act AS (SELECT e.customer_id, e.gender, e.invoice_value, s.start_month,
               date_diff('month', s.start_month, CAST(date_trunc('month', e.transaction_date) AS DATE)) AS k
        FROM enriched_sales e JOIN starts s
          ON e.customer_id = s.customer_id AND e.gender IS NOT DISTINCT FROM s.gender)
SELECT gender, start_month AS cohorts_month, COUNT(DISTINCT customer_id) AS nr_of_customers,
       CAST(SUM(CASE WHEN k = 0 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_0,
       CAST(SUM(CASE WHEN k = 1 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month1,
       CAST(SUM(CASE WHEN k = 2 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_2,
       CAST(SUM(CASE WHEN k = 3 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_3,
       CAST(SUM(CASE WHEN k = 4 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_4,
       CAST(SUM(CASE WHEN k = 5 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_5,
       CAST(SUM(CASE WHEN k = 6 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_6,
       CAST(SUM(CASE WHEN k = 7 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_7,
       CAST(SUM(CASE WHEN k = 8 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_8,
       CAST(SUM(CASE WHEN k = 9 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_9,
       CAST(SUM(CASE WHEN k = 10 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_10,
       CAST(SUM(CASE WHEN k = 11 THEN invoice_value END) AS DOUBLE) / COUNT(DISTINCT customer_id) AS month_11
FROM act GROUP BY gender, start_month
"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = f"""
WITH {_LINES}
SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS lines,
       COUNT(DISTINCT unique_transaction_id) AS orders, CAST(SUM(invoice_value) AS DECIMAL(38, 2)) AS revenue
FROM enriched_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH {_LINES},
activity AS ({CUSTOMER_MONTHLY_ACTIVITY_SQL.replace(f"WITH {_LINES}", "")}),
cohort AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS start_month
  FROM enriched_sales GROUP BY 1)
SELECT month, CASE WHEN month = start_month THEN 'new' ELSE 'returning' END AS buyer_type,
       COUNT(DISTINCT customer_id) AS customers, SUM(orders) AS orders,
       CAST(SUM(revenue) AS DECIMAL(38, 2)) AS revenue
FROM activity JOIN cohort USING (customer_id) GROUP BY 1, 2
"""

COHORT_RETENTION_BY_LOCATION_SQL = (
    COHORT_RETENTION_SQL.replace("e.gender", "e.location")
    .replace("AS cohorts_month, gender,", "AS cohorts_month, location,")
    .replace("GROUP BY start_month, gender", "GROUP BY start_month, location")
)

COHORT_ASSIGNMENT_SQL = f"""
WITH {_LINES}
SELECT customer_id, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS start_month
FROM enriched_sales GROUP BY customer_id
"""

COHORT_ASSIGNMENT_BY_GENDER_SQL = f"""
WITH {_LINES}
SELECT customer_id, gender, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS start_month
FROM enriched_sales GROUP BY customer_id, gender
"""

COHORT_SIZES_SQL = f"""
SELECT start_month, 'gender' AS gender_scope, gender, COUNT(DISTINCT customer_id) AS customers
FROM ({COHORT_ASSIGNMENT_BY_GENDER_SQL}) GROUP BY start_month, gender
UNION ALL
SELECT start_month, 'all', NULL, COUNT(DISTINCT customer_id)
FROM ({COHORT_ASSIGNMENT_SQL}) GROUP BY start_month
"""

RETENTION_RATES_SQL = f"""
SELECT cohorts_month, gender, CAST(k AS INTEGER) AS month_offset, number_of_customers AS cohort_customers,
       [month_0, month1, month2, month3, month4, month5, month6, month7, month8, month9, month10, month11][k + 1]
         AS active_customers,
       CAST([month_0, month1, month2, month3, month4, month5, month6, month7, month8, month9, month10, month11][k + 1]
            AS DOUBLE) / number_of_customers AS retention_rate
FROM ({COHORT_RETENTION_SQL}) CROSS JOIN range(12) AS t(k)
WHERE cohorts_month IS NOT NULL
"""

CUMULATIVE_CLV_BY_GENDER_SQL = f"""
WITH cells AS (
  SELECT gender, cohorts_month, CAST(k AS INTEGER) AS month_offset, nr_of_customers AS cohort_customers,
         COALESCE([month_0, month1, month_2, month_3, month_4, month_5, month_6, month_7, month_8, month_9,
                   month_10, month_11][k + 1], 0) AS month_value
  FROM ({COHORT_CLV_BY_GENDER_SQL}) CROSS JOIN range(12) AS t(k)
  WHERE cohorts_month IS NOT NULL)
SELECT *, SUM(month_value) OVER (PARTITION BY gender, cohorts_month ORDER BY month_offset) AS cumulative_value
FROM cells
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_LINES},
starts AS (SELECT customer_id, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS start_month
           FROM enriched_sales GROUP BY customer_id HAVING MIN(transaction_date) IS NOT NULL),
orders AS (SELECT customer_id, unique_transaction_id, MIN(transaction_date) AS order_date
           FROM enriched_sales WHERE unique_transaction_id IS NOT NULL GROUP BY 1, 2),
per_customer AS (
  SELECT customer_id, COUNT(*) AS orders,
         list_sort(list_distinct(list(order_date))) AS dates
  FROM orders GROUP BY customer_id),
joined AS (
  SELECT s.start_month, s.customer_id, COALESCE(p.orders, 0) AS orders,
         CASE WHEN len(p.dates) >= 2 THEN p.dates[2] - p.dates[1] ELSE 0 END AS to_second
  FROM starts s LEFT JOIN per_customer p USING (customer_id))
SELECT start_month, COUNT(*) AS customers, COUNT(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE orders >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate,
       quantile_disc(to_second, 0.5) FILTER (WHERE orders >= 2) AS median_days_to_second
FROM joined GROUP BY start_month
"""

INTER_PURCHASE_DAYS_SQL = f"""
WITH {_LINES},
days AS (SELECT DISTINCT customer_id, transaction_date FROM enriched_sales WHERE transaction_date IS NOT NULL),
gaps AS (SELECT customer_id,
                transaction_date - LAG(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS g
         FROM days),
stats AS (SELECT customer_id, COUNT(*) AS purchase_days, COUNT(g) AS gaps, AVG(g) AS mean_gap, MAX(g) AS max_gap
          FROM gaps GROUP BY customer_id)
SELECT c.customer_id, COALESCE(purchase_days, 0) AS purchase_days, COALESCE(gaps, 0) AS gaps,
       CAST(mean_gap AS DOUBLE) AS mean_gap_days, max_gap AS max_gap_days
FROM (SELECT DISTINCT customer_id FROM enriched_sales) c LEFT JOIN stats USING (customer_id)
"""
