"""Mailing list of a month's campaign: each customer's segment and best live coupon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_abbrev, month_start
from shopscope.functions.pricing import TOTAL
from shopscope.operators.joins import one_row
from shopscope.operators.materialize import materialize
from shopscope.plans.conformed import best_coupons
from shopscope.plans.rfm import METRIC_COLUMNS, customer_segments
from shopscope.plans.sales import written_lines
from shopscope.sources.tables import read_table


def campaign_offers(lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per customer, the coupon of the category with most spend among those with a live coupon.

    The campaign runs in the month after the latest purchase. Customers who
    never bought in a category with a live coupon stay on the list without an
    offer.
    """
    latest = lines.agg(F.max("transaction_date").alias("_latest"))
    month = one_row(materialize(latest.select(F.add_months(month_start("_latest"), 1).alias("offer_month"))))
    live = best_coupons(coupons.crossJoin(month).where(F.col("month") == month_abbrev("offer_month")), ["product_category"])
    spend = (
        lines.groupBy("customer_id", "product_category")
        .agg(F.sum("invoice_value").cast(TOTAL).alias("category_spend"))
        .where("category_spend is not null")
    )
    offer = F.struct((-F.col("category_spend")).alias("less"), "product_category", "category_spend", "coupon_code", "discount_pct")
    offers = spend.join(live, "product_category").groupBy("customer_id").agg(F.min(offer).alias("_offer"))
    return (
        customer_segments(lines)
        .join(offers, "customer_id", "left")
        .crossJoin(month)
        .select(
            "customer_id",
            "customer_segment",
            "offer_month",
            *[F.col(f"_offer.{c}") for c in ("product_category", "category_spend", "coupon_code", "discount_pct")],
        )
    )


def campaign_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_offers(written_lines(spark, data_dir, [*METRIC_COLUMNS, "product_category"]), read_table(spark, data_dir, "discount_coupon"))
