"""Alerts for customers who stopped buying, raised while order lines stream in.

A purchase date falls due at midnight (UTC) of the 91st day after it. If no
later purchase of that customer has arrived by then, the customer has lapsed
and an alert is written. Lines that arrive after the due time leave the alert
as it is and only tell when the customer came back.

The stream's clock is the latest arrival of any line. Lines must land in order
of arrival; how they are cut into batches makes no difference. Each batch is
reduced to the first arrival of each customer's dates. Of earlier batches, only
each customer's open date (the latest one not yet due) and the alerts matter:
an earlier date than the open one can no longer lapse.

Every batch writes one folder with its events and the open dates. An event is a
new alert, or an earlier return date of an alert that has become known.
`lapsed_customers` reads one row per alert from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.operators.joins import one_row
from shopscope.session import tune
from shopscope.sources.sinks import latest_committed_batch
from shopscope.sources.tables import read_table
from shopscope.streaming.priced_lines import sales_stream
from shopscope.streaming.state import BatchState

# Days from a purchase to the day on which it falls due.
DUE_AFTER = 91

FOLLOWED = "customer_id bigint, day date, arrived timestamp, returned_on date, event boolean, open boolean"
CLOCK = "clock timestamp"


def due_time(day: str = "day") -> Column:
    return F.timestamp_seconds((F.unix_date(day).cast("long") + DUE_AFTER) * 86_400)


def follow_customers(open_days: DataFrame, events: DataFrame, arrivals: DataFrame, clock: DataFrame) -> DataFrame:
    """Events and open dates at the time `clock`, from those before it and the dates that have arrived since."""
    none = {"arrived": F.lit(None).cast("timestamp"), "returned_on": F.lit(None).cast("date")}
    bought = open_days.select("customer_id", "day", "arrived").unionByName(arrivals.select("customer_id", "day", "arrived"))
    days = (
        bought.withColumns({"returned_on": none["returned_on"], "alerted": F.lit(False)})
        .unionByName(events.select("customer_id", "day", none["arrived"].alias("arrived"), "returned_on", F.lit(True).alias("alerted")))
        .groupBy("customer_id", "day")
        .agg(F.min("arrived").alias("arrived"), F.min("returned_on").alias("returned_on"), F.max("alerted").alias("alerted"))
        .crossJoin(one_row(clock))
        .withColumn("due_at", due_time())
        .withColumn("waiting", F.coalesce((F.col("arrived") < F.col("due_at")) & (F.col("due_at") > F.col("clock")), F.lit(False)))
    )
    later = Window.partitionBy("customer_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "*",
        F.min("arrived").over(later).alias("later_arrival"),
        F.min(F.when(F.col("arrived").isNotNull(), F.col("day"))).over(later).alias("next_day"),
        F.coalesce(F.max("waiting").over(later), F.lit(False)).alias("overtaken"),
    )
    lapsed = F.expr("not alerted and arrived < due_at and due_at <= clock and (later_arrival is null or later_arrival >= due_at)")
    back = F.expr("alerted and next_day is not null and (returned_on is null or next_day < returned_on)")
    return days.select(
        "customer_id",
        "day",
        "arrived",
        F.col("next_day").alias("returned_on"),
        F.coalesce(lapsed | back, F.lit(False)).alias("event"),
        (F.col("waiting") & ~F.col("overtaken")).alias("open"),
    ).where("event or open")


class LapsedCustomersMerge:
    """foreachBatch function writing the alerts and return dates that one batch of order lines brings."""

    def __init__(self, sink_dir: str, customers: DataFrame):
        self.state = BatchState(sink_dir)
        self.customers = customers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, state = batch.sparkSession, self.state
        if state.done(spark, "followed", batch_id):
            return
        first = batch.groupBy("customer_id", F.col("transaction_date").alias("day")).agg(
            F.min("ingested_at").alias("arrived"), F.max("ingested_at").alias("clock")
        )
        arrivals = state.write(first, "arrivals", batch_id)
        clocks = state.latest(spark, "clock", CLOCK, below=batch_id).unionByName(arrivals.select("clock"))
        clock = state.write(clocks.agg(F.max("clock").alias("clock")), "clock", batch_id)
        known = arrivals.where("customer_id is not null and day is not null").join(self.customers.select("customer_id"), "customer_id", "left_semi")
        open_days = state.latest(spark, "followed", FOLLOWED, below=batch_id).where("open")
        events = state.appended_before(spark, "followed", batch_id, FOLLOWED).where("event")
        state.write(follow_customers(open_days, events, known, clock), "followed", batch_id)


def lapsed_customers(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per alert, with the earliest return date known so far."""
    state = BatchState(sink_dir)
    last = latest_committed_batch(spark, state.folder("followed"))
    events = state.appended_before(spark, "followed", 0 if last is None else last + 1, FOLLOWED).where("event")
    alerts = events.groupBy("customer_id", F.col("day").alias("last_purchase_date")).agg(F.min("returned_on").alias("returned_on"))
    return alerts.select("customer_id", "last_purchase_date", due_time("last_purchase_date").alias("due_at"), "returned_on")


def run_lapsed_customers(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file landed so far, then stop; returns the alerts.

    Calling it again later goes on from there, without losing or repeating an alert.
    """
    tune(spark)
    query = (
        sales_stream(spark, landing_dir, files_per_batch)
        .select("customer_id", "transaction_date", "ingested_at")
        .writeStream.foreachBatch(LapsedCustomersMerge(sink_dir, read_table(spark, tables_dir, "customers_data")))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lapsed_customers(spark, sink_dir)
