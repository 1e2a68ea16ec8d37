"""RFM analysis: recency, frequency and monetary value per customer, quartile
scores, segment names, and the reports built on them.

The per-customer metrics come from one grouped aggregate over the priced lines
(partial aggregation happens before the shuffle, so a very large customer only
adds one partial row per task). The reference day and the cut points are
one-row global aggregates that are broadcast back; no step uses a window
without a partition key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.pricing import TOTAL
from shopscope.functions.segments import ascending_score, combined_score, descending_score, segment_name
from shopscope.operators.joins import one_row
from shopscope.operators.materialize import materialize
from shopscope.operators.quantiles import approx_quantiles, cut_name, exact_quantiles
from shopscope.plans.sales import ATTRIBUTES, ENRICHED_SALES_SQL, enrich_sales, enriched_lines, with_prices, written_lines
from shopscope.session import tune
from shopscope.sources.sinks import published
from shopscope.sources.tables import Tables, load_tables

# What the per-customer metrics read of a line.
METRIC_COLUMNS = ["customer_id", "unique_transaction_id", "transaction_date", "invoice_value"]
QUARTILES = (0.25, 0.5, 0.75, 1.0)
METRIC_PREFIX = {"recency": "r", "frequency": "f", "monetary": "m"}


def frequency_monetary(lines: DataFrame) -> DataFrame:
    """Last purchase date, distinct orders and total spend per customer."""
    return lines.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("unique_transaction_id").alias("frequency"),
        F.round(F.sum("invoice_value"), 2).cast(TOTAL).alias("monetary"),
    )


def recency(fm: DataFrame) -> DataFrame:
    """Days from each customer's last purchase to the latest purchase of anyone."""
    reference_day = one_row(fm.agg(F.max("last_purchase_date").alias("_reference_day")))
    return fm.crossJoin(reference_day).select(
        "customer_id",
        "frequency",
        "monetary",
        F.datediff("_reference_day", "last_purchase_date").cast("long").alias("recency"),
    )


def customer_metrics(lines: DataFrame) -> DataFrame:
    """Recency, frequency and spend per customer, from written per-customer totals.

    The totals are checkpointed once, since the reference day, the cut points
    and the scores each read them again.
    """
    return recency(materialize(frequency_monetary(lines)))


def cutpoints(rfm: DataFrame, exact: bool = True) -> DataFrame:
    """One row: r25 ... r100, f25 ... f100, m25 ... m100."""
    quantiles = exact_quantiles if exact else approx_quantiles
    return quantiles(rfm, METRIC_PREFIX, QUARTILES)


def _cut_columns(prefix: str) -> list[str]:
    return [cut_name(prefix, p) for p in QUARTILES]


def scores(rfm: DataFrame, cuts: DataFrame) -> DataFrame:
    """r, f and m scores against the cut points, and the combined fm score."""
    scored = rfm.crossJoin(one_row(cuts)).select(
        "customer_id",
        "frequency",
        "monetary",
        "recency",
        descending_score("recency", _cut_columns("r")).alias("r_score"),
        ascending_score("frequency", _cut_columns("f")).alias("f_score"),
        ascending_score("monetary", _cut_columns("m")).alias("m_score"),
    )
    return scored.withColumn("fm_score", combined_score("f_score", "m_score"))


def segments(scored: DataFrame) -> DataFrame:
    return scored.select("customer_id", segment_name().alias("customer_segment"))


def scored_customers(lines: DataFrame, exact: bool = True) -> DataFrame:
    """Per customer: metrics, scores and segment.

    The per-customer metrics are written once: the reference day, the cut
    points and the scores all read them, and each would otherwise rescan and
    re-price the order lines.
    """
    return with_segments(customer_metrics(lines), exact)


def with_segments(rfm: DataFrame, exact: bool = True) -> DataFrame:
    """Scores and segment of each customer from written metrics."""
    return scores(rfm, cutpoints(rfm, exact)).withColumn("customer_segment", segment_name())


def customer_segments(lines: DataFrame, exact: bool = True) -> DataFrame:
    return scored_customers(lines, exact).select("customer_id", "customer_segment")


def known_customer_totals(tables: Tables) -> DataFrame:
    """frequency_monetary() of the priced lines, without joining a line to its customer.

    Lines are summed per customer first. A customer with several rows counts each
    line as often, so the spend is multiplied by the number of rows.
    """
    priced = with_prices(tables.online_sales, tables.tax_amount, tables.discount_coupon)
    # Within one customer the short order number tells orders apart as well as the whole key.
    totals = frequency_monetary(priced.withColumn("unique_transaction_id", F.col("transaction_id")))
    rows = tables.customers_data.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    spend = (F.col("monetary") * F.col("_rows")).cast(TOTAL).alias("monetary")
    return totals.join(rows, "customer_id", "inner").select("customer_id", "last_purchase_date", "frequency", spend)


def segment_sales(tables: Tables, exact: bool = True) -> DataFrame:
    """Every priced line with its customer's segment.

    The segments come from totals per customer and become a column of the
    customer table, so lines meet the customers only once. That table is written
    first: adaptive execution splits the lines of a very large customer only
    where both sides of the join come straight from a shuffle.
    """
    segmented = with_segments(recency(materialize(known_customer_totals(tables))), exact)
    customers = tables.customers_data.join(segmented.select("customer_id", "customer_segment"), "customer_id", "inner")
    known = replace(tables, customers_data=materialize(customers, "segmented_customers"))
    return enrich_sales(known, attributes=[*ATTRIBUTES, "customer_segment"], price_first=False)


def segment_profile(lines: DataFrame, exact: bool = True) -> DataFrame:
    customers = scored_customers(lines, exact)
    total = one_row(customers.agg(F.count(F.lit(1)).alias("_all")))
    return (
        customers.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("monetary").cast(TOTAL).alias("revenue"),
            F.avg("recency").cast("double").alias("avg_recency"),
            F.avg("frequency").cast("double").alias("avg_frequency"),
            F.avg("monetary").cast("double").alias("avg_monetary"),
        )
        .crossJoin(total)
        .select(
            "customer_segment",
            "customers",
            (F.col("customers") / F.col("_all")).alias("share_of_customers"),
            "revenue",
            "avg_recency",
            "avg_frequency",
            "avg_monetary",
        )
    )


def top_customers(lines: DataFrame, n: int = 100, exact: bool = True) -> DataFrame:
    """The n biggest spenders; the sort is a bounded top-n, not a global sort."""
    top = (
        scored_customers(lines, exact)
        .where(F.col("monetary").isNotNull())
        .orderBy(F.desc("monetary"), F.asc("customer_id"))
        .limit(n)
    )
    order = Window.orderBy(F.desc("monetary"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(order).cast("long").alias("position"),
        "customer_id",
        "monetary",
        "frequency",
        "recency",
        "customer_segment",
    )


def segment_by_location(lines: DataFrame, exact: bool = True) -> DataFrame:
    pairs = lines.select("customer_id", "location").distinct()
    customers = scored_customers(lines, exact).select("customer_id", "customer_segment", "monetary")
    return (
        pairs.join(customers, "customer_id", "inner")
        .groupBy("location", "customer_segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(TOTAL).alias("monetary"))
    )


def segment_migration(
    lines: DataFrame,
    first: tuple[dt.date, dt.date] = (dt.date(2019, 1, 1), dt.date(2019, 6, 30)),
    second: tuple[dt.date, dt.date] = (dt.date(2019, 7, 1), dt.date(2019, 12, 31)),
    exact: bool = True,
) -> DataFrame:
    """Segment of each customer in two periods, each scored on its own."""

    def period(bounds, name):
        lo, hi = bounds
        part = lines.where(F.col("transaction_date").between(F.lit(lo), F.lit(hi)))
        return customer_segments(part, exact).withColumnRenamed("customer_segment", name)

    both = period(first, "segment_h1").join(period(second, "segment_h2"), "customer_id", "full")
    return both.groupBy("segment_h1", "segment_h2").agg(F.count(F.lit(1)).alias("customers"))


def customer_360(lines: DataFrame, exact: bool = True) -> DataFrame:
    """One wide row per customer, from per-customer frames joined on customer_id."""
    attrs = lines.groupBy("customer_id").agg(
        F.min("gender").alias("gender"),
        F.min("location").alias("location"),
        F.count_distinct(F.struct("gender", "location")).alias("customer_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.min("transaction_date").alias("_first_date"),
    )
    scored = scored_customers(lines, exact)
    return attrs.join(scored, "customer_id", "inner").select(
        "customer_id",
        "gender",
        "location",
        F.col("customer_rows").cast("long"),
        F.trunc("_first_date", "month").alias("start_month"),
        "last_purchase_date",
        "frequency",
        "monetary",
        "recency",
        "r_score",
        "fm_score",
        "customer_segment",
        F.col("lines").cast("long"),
    )


def customer_revenue_concentration(lines: DataFrame, fractions=(0.01, 0.10, 0.20)) -> DataFrame:
    """Revenue share of the top customers by spend, without sorting customers.

    The k-th largest spend t is found by exact selection; the k largest spends
    then sum to (sum of spends above t) + (k - count above t) * t, since every
    customer tied at t contributes exactly t whichever of them is picked.
    """
    spenders = materialize(
        frequency_monetary(lines).where(F.col("monetary") > 0).select("customer_id", "monetary")
    )
    cuts = exact_quantiles(spenders, {"monetary": "t"}, fractions, from_top=True)
    stats = spenders.crossJoin(one_row(cuts)).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("monetary").alias("_total"),
        *[
            F.sum(F.when(F.col("monetary") > F.col(cut_name("t", f)), F.col("monetary"))).alias(f"_above_sum{i}")
            for i, f in enumerate(fractions)
        ],
        *[
            F.count(F.when(F.col("monetary") > F.col(cut_name("t", f)), 1)).alias(f"_above_n{i}")
            for i, f in enumerate(fractions)
        ],
        *[F.first(cut_name("t", f)).alias(f"_t{i}") for i, f in enumerate(fractions)],
    )
    rows = []
    for i, f in enumerate(fractions):
        k = F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(f)))).cast("long")
        revenue = (
            F.coalesce(F.col(f"_above_sum{i}"), F.lit(0))
            + (k - F.col(f"_above_n{i}")) * F.coalesce(F.col(f"_t{i}"), F.lit(0))
        ).cast(TOTAL)
        rows.append(
            F.struct(
                F.lit(f).cast("double").alias("top_fraction"),
                k.alias("customers"),
                revenue.alias("revenue"),
                F.try_divide(revenue.cast("double"), F.col("_total").cast("double")).alias("revenue_share"),
            )
        )
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


# --- jobs: (spark, data_dir) -> DataFrame -------------------------------------------------


def rfm_segmented_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced lines with segments, written as a table."""
    return published(segment_sales(load_tables(tune(spark), data_dir)), "rfm_segmented_sales")


def rfm_frequency_monetary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency_monetary(enriched_lines(spark, data_dir))


def rfm_recency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_metrics(enriched_lines(spark, data_dir))


def rfm_cutpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cutpoints(customer_metrics(enriched_lines(spark, data_dir)), exact=True)


def rfm_cutpoints_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cutpoints(customer_metrics(enriched_lines(spark, data_dir)), exact=False)


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = customer_metrics(enriched_lines(spark, data_dir))
    return scores(rfm, cutpoints(rfm))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(enriched_lines(spark, data_dir))


def segment_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_profile(enriched_lines(spark, data_dir))


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers(enriched_lines(spark, data_dir))


def segment_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_by_location(written_lines(spark, data_dir, [*METRIC_COLUMNS, "location"]))


def segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_migration(enriched_lines(spark, data_dir))


def customer_360_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(customer_360(written_lines(spark, data_dir, [*METRIC_COLUMNS, "gender", "location"])), "customer_360")


def customer_revenue_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_revenue_concentration(enriched_lines(spark, data_dir))



# Reference SQL of the RFM chain over views of the four raw tables; each
# statement says what the job of the same name returns.
_LINES = f"enriched_sales AS ({ENRICHED_SALES_SQL})"

RFM_FREQUENCY_MONETARY_SQL = f"""
WITH {_LINES}
SELECT customer_id, MAX(transaction_date) AS last_purchase_date,
       COUNT(DISTINCT unique_transaction_id) AS frequency,
       CAST(ROUND(SUM(invoice_value), 2) AS DECIMAL(38, 2)) AS monetary
FROM enriched_sales GROUP BY customer_id
"""

RFM_RECENCY_SQL = f"""
WITH fm AS ({RFM_FREQUENCY_MONETARY_SQL})
SELECT customer_id, frequency, monetary,
       CAST(date_diff('day', last_purchase_date, (SELECT MAX(last_purchase_date) FROM fm)) AS BIGINT) AS recency
FROM fm
"""

_CUTS_OF = """
(SELECT MAX(CASE WHEN i = CEIL(0.25 * n) THEN v END) AS {p}25, MAX(CASE WHEN i = CEIL(0.5 * n) THEN v END) AS {p}50,
        MAX(CASE WHEN i = CEIL(0.75 * n) THEN v END) AS {p}75, MAX(CASE WHEN i = n THEN v END) AS {p}100
 FROM (SELECT {c} AS v, ROW_NUMBER() OVER (ORDER BY {c}) AS i, COUNT(*) OVER () AS n
       FROM rec WHERE {c} IS NOT NULL))
"""

RFM_CUTPOINTS_SQL = f"""
WITH rec AS ({RFM_RECENCY_SQL})
SELECT * FROM {_CUTS_OF.format(p="r", c="recency")} AS r,
              {_CUTS_OF.format(p="f", c="frequency")} AS f,
              {_CUTS_OF.format(p="m", c="monetary")} AS m
"""

RFM_SCORES_SQL = f"""
WITH rec AS ({RFM_RECENCY_SQL}), cuts AS ({RFM_CUTPOINTS_SQL}),
scored AS (
  SELECT customer_id, frequency, monetary, recency,
         CAST(CASE WHEN recency <= r25 THEN 4 WHEN recency <= r50 THEN 3 WHEN recency <= r75 THEN 2
                   WHEN recency <= r100 THEN 1 END AS BIGINT) AS r_score,
         CAST(CASE WHEN frequency <= f25 THEN 1 WHEN frequency <= f50 THEN 2 WHEN frequency <= f75 THEN 3
                   WHEN frequency <= f100 THEN 4 END AS BIGINT) AS f_score,
         CAST(CASE WHEN monetary <= m25 THEN 1 WHEN monetary <= m50 THEN 2 WHEN monetary <= m75 THEN 3
                   WHEN monetary <= m100 THEN 4 END AS BIGINT) AS m_score
  FROM rec, cuts)
SELECT *, CAST((f_score + m_score + 1) // 2 AS BIGINT) AS fm_score FROM scored
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH scores AS ({RFM_SCORES_SQL}),
names(r, fm, customer_segment) AS (VALUES
  (4, 1, 'Recent Customers'), (4, 2, 'Potential Loyalists'), (4, 3, 'Loyal Customers'), (4, 4, 'Top Customers'),
  (3, 1, 'Recent Customers'), (3, 2, 'Customers Needing Attention'), (3, 3, 'Potential Loyalists'),
  (3, 4, 'Loyal Customers'),
  (2, 1, 'Hibernating'), (2, 2, 'Customers Needing Attention'), (2, 3, 'Customers Needing Attention'),
  (2, 4, 'At Risk'),
  (1, 1, 'Lost'), (1, 2, 'Hibernating'), (1, 3, 'At Risk'), (1, 4, 'Cant Lose Them'))
SELECT s.customer_id, n.customer_segment
FROM scores s LEFT JOIN names n ON s.r_score = n.r AND s.fm_score = n.fm
"""

RFM_SEGMENTED_SALES_SQL = f"""
WITH {_LINES}, seg AS ({CUSTOMER_SEGMENTS_SQL})
SELECT e.*, seg.customer_segment FROM enriched_sales e JOIN seg USING (customer_id)
"""

SEGMENT_PROFILE_SQL = f"""
WITH rec AS ({RFM_RECENCY_SQL}), seg AS ({CUSTOMER_SEGMENTS_SQL})
SELECT customer_segment, COUNT(*) AS customers,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share_of_customers,
       CAST(SUM(monetary) AS DECIMAL(38, 2)) AS revenue,
       CAST(AVG(recency) AS DOUBLE) AS avg_recency, CAST(AVG(frequency) AS DOUBLE) AS avg_frequency,
       CAST(AVG(monetary) AS DOUBLE) AS avg_monetary
FROM rec JOIN seg USING (customer_id) GROUP BY customer_segment
"""

TOP_CUSTOMERS_SQL = f"""
WITH sc AS ({RFM_SCORES_SQL}), seg AS ({CUSTOMER_SEGMENTS_SQL})
SELECT ROW_NUMBER() OVER (ORDER BY monetary DESC, customer_id) AS position, customer_id, monetary, frequency,
       recency, customer_segment
FROM sc JOIN seg USING (customer_id) WHERE monetary IS NOT NULL
QUALIFY position <= 100
"""

SEGMENT_BY_LOCATION_SQL = f"""
WITH {_LINES}, pairs AS (SELECT DISTINCT customer_id, location FROM enriched_sales),
seg AS ({CUSTOMER_SEGMENTS_SQL}), rec AS ({RFM_RECENCY_SQL})
SELECT location, customer_segment, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(monetary) AS DECIMAL(38, 2)) AS monetary
FROM pairs JOIN seg USING (customer_id) JOIN rec USING (customer_id) GROUP BY 1, 2
"""

_HALF = "enriched_sales AS (SELECT * FROM ({lines}) WHERE transaction_date BETWEEN DATE '{first}' AND DATE '{last}')"

SEGMENT_MIGRATION_SQL = f"""
WITH h1 AS ({CUSTOMER_SEGMENTS_SQL.replace(_LINES, _HALF.format(lines=ENRICHED_SALES_SQL, first="2019-01-01", last="2019-06-30"))}),
h2 AS ({CUSTOMER_SEGMENTS_SQL.replace(_LINES, _HALF.format(lines=ENRICHED_SALES_SQL, first="2019-07-01", last="2019-12-31"))})
SELECT h1.customer_segment AS segment_h1, h2.customer_segment AS segment_h2, COUNT(*) AS customers
FROM h1 FULL JOIN h2 ON h1.customer_id = h2.customer_id GROUP BY 1, 2
"""

CUSTOMER_REVENUE_CONCENTRATION_SQL = f"""
WITH fm AS ({RFM_FREQUENCY_MONETARY_SQL}),
ranked AS (
  SELECT monetary, ROW_NUMBER() OVER (ORDER BY monetary DESC, customer_id) AS i, COUNT(*) OVER () AS n,
         SUM(monetary) OVER () AS total
  FROM fm WHERE monetary > 0),
fractions(top_fraction) AS (VALUES (0.01), (0.10), (0.20))
SELECT CAST(top_fraction AS DOUBLE) AS top_fraction, CAST(CEIL(top_fraction * n) AS BIGINT) AS customers,
       CAST(SUM(monetary) AS DECIMAL(38, 2)) AS revenue,
       CAST(SUM(monetary) AS DOUBLE) / CAST(MAX(total) AS DOUBLE) AS revenue_share
FROM ranked, fractions WHERE i <= CEIL(top_fraction * n) GROUP BY top_fraction, n
"""

CUSTOMER_360_SQL = f"""
WITH {_LINES},
attrs AS (
  SELECT customer_id, MIN(gender) AS gender, MIN(location) AS location,
         COUNT(DISTINCT {{'g': gender, 'l': location}}) AS customer_rows, COUNT(*) AS lines,
         CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS start_month,
         MAX(transaction_date) AS last_purchase_date
  FROM enriched_sales GROUP BY customer_id),
sc AS ({RFM_SCORES_SQL}), seg AS ({CUSTOMER_SEGMENTS_SQL})
SELECT customer_id, gender, location, customer_rows, start_month, last_purchase_date, frequency, monetary,
       recency, r_score, fm_score, customer_segment, lines
FROM sc JOIN attrs USING (customer_id) JOIN seg USING (customer_id)
"""
