"""Price order lines as they land, into an append-only priced table.

The landing folder is a file stream source: every new Parquet file is read
once, in arrival order, at most `files_per_batch` files per micro-batch. Tax
rates, coupons and customers are static tables joined to each batch. The
Parquet file sink records each committed batch in its own log, and the
checkpoint folder records which files each batch read, so after a stop the
query neither drops nor repeats a line.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from shopscope.plans.sales import price_lines
from shopscope.session import tune
from shopscope.sources.schemas import ONLINE_SALES
from shopscope.sources.tables import read_table


# Batches in which one run takes all landed files.
BATCHES = 8


def sales_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Order lines from the landing folder as a stream with the declared schema.

    Every batch reads the lookups and what earlier batches have kept, so with a
    fixed number of files per batch a long backlog would cost its square. By
    default the batches grow with the number of landed files instead.
    """
    if files_per_batch is None:
        landed = len(spark.read.schema(ONLINE_SALES).parquet(landing_dir).inputFiles())
        files_per_batch = max(1, math.ceil(landed / BATCHES))
    return (
        spark.readStream.schema(ONLINE_SALES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def priced_stream(spark: SparkSession, landing_dir: str, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing stream priced against the static lookups read from tables_dir."""
    tune(spark)
    return price_lines(
        sales_stream(spark, landing_dir, files_per_batch),
        read_table(spark, tables_dir, "tax_amount"),
        read_table(spark, tables_dir, "discount_coupon"),
        read_table(spark, tables_dir, "customers_data"),
    )


def run_priced_lines(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file landed so far, then stop; returns the priced table.

    Calling it again later processes only the files that landed since.
    """
    query = (
        priced_stream(spark, landing_dir, tables_dir, files_per_batch)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(sink_dir)
    )
    query.awaitTermination()
    return spark.read.parquet(sink_dir)
