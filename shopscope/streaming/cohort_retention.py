"""The cohort retention matrix kept current while order lines stream in.

Retention depends on lines only through the distinct (customer, gender,
month) triples they produce, so that is all the job keeps: each batch
appends the triples it is first to see. A customer whose triples change is
taken out of the matrix as it counted before the batch and put back as it
counts after, which moves a customer to an earlier cohort when a late line
predates its first month. The work per batch follows the customers the batch
touches, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.plans.cohorts import PERIODS, active_bit, retention_column, retention_members
from shopscope.streaming.priced_lines import priced_stream
from shopscope.streaming.state import BatchState, null_safe_keys

TRIPLES = "customer_id bigint, gender string, month date"
KEYS = ["customer_id", "gender", "month"]
CELLS = [retention_column(k) for k in range(PERIODS)]
MATRIX = "cohorts_month date, gender string, number_of_customers bigint, " + ", ".join(f"{c} bigint" for c in CELLS)


def _signed_cells(triples: DataFrame, sign: int) -> DataFrame:
    members = retention_members(triples, "gender", PERIODS)
    return members.select(
        F.col("start_month").alias("cohorts_month"),
        "gender",
        F.lit(sign).cast("long").alias("number_of_customers"),
        *[(active_bit(k) * F.lit(sign)).cast("long").alias(retention_column(k)) for k in range(PERIODS)],
    )


class CohortRetentionMerge:
    """foreachBatch function folding one batch of priced lines into the matrix."""

    def __init__(self, state_dir: str):
        self.state = BatchState(state_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = self.state
        if state.done(spark, "matrix", batch_id):
            return
        triples = batch.select("customer_id", "gender", month_start("transaction_date").alias("month")).distinct()
        seen = state.appended_before(spark, "triples", batch_id, TRIPLES)
        fresh = state.write(triples.join(seen, null_safe_keys(triples, seen, KEYS), "left_anti"), "triples", batch_id)

        moved = fresh.select("customer_id").distinct()
        old = seen.join(moved, "customer_id", "left_semi")
        previous = state.latest(spark, "matrix", MATRIX, below=batch_id)
        matrix = (
            previous.unionByName(_signed_cells(old, -1))
            .unionByName(_signed_cells(old.unionByName(fresh), 1))
            .groupBy("cohorts_month", "gender")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ["number_of_customers", *CELLS]])
            .where(F.col("number_of_customers") != 0)
        )
        state.write(matrix, "matrix", batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.state.latest(spark, "matrix", MATRIX).orderBy("cohorts_month", "gender")


def run_cohort_retention(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fold every landed file into the retention matrix, then stop; returns the matrix."""
    merge = CohortRetentionMerge(state_dir)
    query = (
        priced_stream(spark, landing_dir, tables_dir, files_per_batch)
        .select("customer_id", "gender", "transaction_date")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merge.current(spark)
