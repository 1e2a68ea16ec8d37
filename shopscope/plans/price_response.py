"""How strongly each product's monthly sales react to its price.

The logarithm of a product's units in a month is explained by the product, the
month and the product's price: ln(units) = a + b + e ln(price). The month's part
b is shared by all products, so a season that lifts everything isn't mistaken for
a price effect. e is the product's elasticity.

All products enter one least-squares fit, solved without one large matrix. Each
product's own a and e are first taken out of its rows; what is left are equations
in the months alone, which tasks add up to one small matrix. With the months
solved, every product's e follows from its own rows. Sizes depend on the number
of months, not on the number of products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.calendar import month_start
from shopscope.operators.materialize import materialize
from shopscope.plans.quality import dedupe_sales_lines
from shopscope.session import tune
from shopscope.sources.tables import read_table

# Relative size below which a number counts as zero.
_TINY = 1e-9


def monthly_prices(lines: DataFrame) -> DataFrame:
    """Per product and month: units sold and their mean price in cents precision."""
    sold = lines.where("transaction_date is not null and quantity > 0 and avg_price > 0")
    paid = F.sum(F.col("quantity").cast("decimal(18,0)") * F.col("avg_price"))
    monthly = sold.groupBy("product_sku", month_start("transaction_date").alias("month")).agg(F.sum("quantity").alias("units"), paid.alias("paid"))
    return monthly.select("product_sku", "month", "units", F.round(F.col("paid") / F.col("units"), 2).cast("decimal(12,2)").alias("price"))


def _own_part(log_price: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what a product's own level and elasticity can explain."""
    level = np.full((len(log_price), 1), len(log_price) ** -0.5)
    slope = log_price - log_price.mean()
    size = np.linalg.norm(slope)
    return np.hstack([level, slope[:, None] / size]) if size > _TINY * max(1.0, np.abs(log_price).max()) else level


def _products(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Months, ln(units) and ln(price) of every product of a batch."""
    bounds = np.append(0, np.cumsum(batch.column("months").value_lengths().to_numpy()))
    months, units, prices = (batch.column(c).flatten().to_numpy() for c in ("months", "units", "prices"))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield months[a:b], np.log(units[a:b].astype(float)), np.log(prices[a:b])


def _month_equations(size: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            for months, units, prices in _products(batch):
                own = _own_part(prices)
                rest = np.eye(len(months)) - own @ own.T
                left[np.ix_(months, months)] += rest
                right[months] += rest @ units
        cells = np.column_stack([left, right]).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "value"])

    return add_up


def _elasticities(month_part: np.ndarray, free: np.ndarray):
    """free holds, as columns, the changes of all months that the fit cannot tell apart."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for months, units, prices in _products(batch):
                own, slope = _own_part(prices), prices - prices.mean()
                known = own.shape[1] == 2 and np.abs(slope @ free[months]).max(initial=0) <= 1e-6 * np.linalg.norm(slope)
                found.append(slope @ (units - month_part[months]) / (slope @ slope) if known else None)
            yield pa.RecordBatch.from_arrays([batch.column("product_sku"), pa.array(found, pa.float64())], names=["product_sku", "elasticity"])

    return solve


def price_response(monthly: DataFrame) -> DataFrame:
    """Per product: months, lowest and highest price, and elasticity, from (product_sku, month, units, price).

    The elasticity is null where the data do not settle it, as for a product
    whose price never changes.
    """
    monthly = materialize(monthly, "monthly_prices")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    size = (last.year - first.year) * 12 + last.month - first.month + 1 if first else 1
    index = F.lit(0) if first is None else ((F.year("month") - first.year) * 12 + F.month("month") - first.month).cast("int")
    # A product has at most one entry per month.
    entries = F.sort_array(F.collect_list(F.struct(index.alias("i"), "units", F.col("price").cast("double").alias("price"))))
    products = monthly.groupBy("product_sku").agg(
        F.count(F.lit(1)).alias("months_sold"), F.min("price").alias("min_price"), F.max("price").alias("max_price"), entries.alias("e")
    )
    products = materialize(products.select("*", F.col("e.i").alias("months"), F.col("e.units").alias("units"), F.col("e.price").alias("prices")).drop("e"), "product_months")
    lists = products.select("product_sku", "months", "units", "prices")
    cells = lists.mapInArrow(_month_equations(size), "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    equations = np.zeros(size * (size + 1))
    for cell, value in cells:
        equations[cell] = value
    equations = equations.reshape(size, size + 1)
    values, vectors = np.linalg.eigh(equations[:, :-1])
    settled = values > _TINY * max(values.max(), 1.0)
    month_part = vectors[:, settled] @ ((vectors[:, settled].T @ equations[:, -1]) / values[settled])
    solved = lists.mapInArrow(_elasticities(month_part, vectors[:, ~settled]), "product_sku string, elasticity double")
    return products.select("product_sku", F.col("months_sold").alias("months"), "min_price", "max_price").join(solved, "product_sku")


def price_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elasticity of every product's monthly units to its price, seasons taken out."""
    tune(spark)
    return price_response(monthly_prices(dedupe_sales_lines(read_table(spark, data_dir, "online_sales"))))
