"""Monthly revenue from a stream of priced lines, with a closing rule for late data.

A month closes at 00:00 UTC on the 8th day of the following month. A line
that reaches the warehouse (ingested_at) before its month closes is on time;
a later line is late and is also written to a side table for review. The
arrival clock is the largest ingested_at seen so far: once it passes a
month's close, that month is emitted to the closed-months table.

Each micro-batch adds one small partial aggregate per month it touches
(months x batches rows in all), written under its batch id, so a batch run
again after a stop replaces its own rows instead of adding them twice. The
monthly figures are sums over the partials and do not depend on how the
stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.functions.pricing import TOTAL
from shopscope.sources.sinks import latest_committed_batch
from shopscope.streaming.priced_lines import priced_stream
from shopscope.streaming.state import priced_once

CLOSE_DAY = 8

PARTIAL_SCHEMA = (
    "month date, revenue decimal(38,2), on_time_lines bigint, late_revenue decimal(38,2), "
    "late_lines bigint, max_ingested_at timestamp, batch int"
)


def month_close(month: str = "month") -> Column:
    """00:00 UTC on the CLOSE_DAY-th day of the month after `month`."""
    nxt = F.add_months(F.col(month), 1)
    return F.make_timestamp(F.year(nxt), F.month(nxt), F.lit(CLOSE_DAY), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def tag_lateness(lines: DataFrame) -> DataFrame:
    """Dated lines with their month and whether they arrived after it closed."""
    return (
        lines.where(F.col("transaction_date").isNotNull())
        .withColumn("month", month_start("transaction_date"))
        .withColumn("late", F.col("ingested_at") >= month_close())
    )


def partials(tagged: DataFrame) -> DataFrame:
    late = F.col("late")
    return tagged.groupBy("month").agg(
        F.sum(F.when(~late, F.col("invoice_value"))).cast(TOTAL).alias("revenue"),
        F.count(F.when(~late, 1)).alias("on_time_lines"),
        F.sum(F.when(late, F.col("invoice_value"))).cast(TOTAL).alias("late_revenue"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max("ingested_at").alias("max_ingested_at"),
    )


def monthly_from_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("month").agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("on_time_lines").cast("long").alias("on_time_lines"),
        F.sum("late_revenue").cast(TOTAL).alias("late_revenue"),
        F.sum("late_lines").cast("long").alias("late_lines"),
    )


class MonthlyRevenueBatch:
    """foreachBatch function: partials, late side table and closed months."""

    def __init__(self, state_dir: str):
        self.partials_root = f"{state_dir}/partials"
        self.late_root = f"{state_dir}/late_lines"
        self.closed_root = f"{state_dir}/closed_months"

    def all_partials(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        if latest_committed_batch(spark, self.partials_root) is None:
            return spark.createDataFrame([], PARTIAL_SCHEMA)
        parts = spark.read.parquet(self.partials_root)
        return parts if upto is None else parts.where(F.col("batch") <= upto)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = tag_lateness(batch)
        tagged.where("late").drop("month", "late").write.mode("overwrite").parquet(
            f"{self.late_root}/batch={batch_id}"
        )
        partials(tagged).write.mode("overwrite").parquet(f"{self.partials_root}/batch={batch_id}")

        parts = self.all_partials(spark, upto=batch_id)
        clock = parts.agg(F.max("max_ingested_at").alias("_clock"))
        closed = (
            monthly_from_partials(parts)
            .crossJoin(F.broadcast(clock))
            .where(month_close() <= F.col("_clock"))
            .drop("_clock")
        )
        closed.write.mode("overwrite").parquet(f"{self.closed_root}/batch={batch_id:012d}")

    def monthly(self, spark: SparkSession) -> DataFrame:
        """Every month seen so far, closed or not."""
        return monthly_from_partials(self.all_partials(spark))

    def late_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.late_root)


def run_monthly_revenue(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every landed file; returns revenue per month over all lines so far."""
    step = MonthlyRevenueBatch(state_dir)
    query = (
        priced_stream(spark, landing_dir, tables_dir, files_per_batch)
        .writeStream.foreachBatch(priced_once(step))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return step.monthly(spark)
