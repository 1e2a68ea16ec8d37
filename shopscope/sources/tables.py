"""Readers for the retailer's four Parquet tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Extra columns of the file are kept after the declared ones, so a table that
    grows new fields still flows through the analyses unchanged.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    declared = {f.name for f in schema.fields}
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table and conform it to its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


@dataclass(frozen=True)
class Tables:
    online_sales: DataFrame
    tax_amount: DataFrame
    discount_coupon: DataFrame
    customers_data: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The four inputs, lazily, with declared types."""
    return Tables(
        online_sales=read_table(spark, data_dir, "online_sales"),
        tax_amount=read_table(spark, data_dir, "tax_amount"),
        discount_coupon=read_table(spark, data_dir, "discount_coupon"),
        customers_data=read_table(spark, data_dir, "customers_data"),
    )
