"""Product recommendations from what customers with the same purchases bought.

Two products are similar if many of the customers who bought one also bought the
other. A product's score for a customer is the sum of its similarities to all
products that the customer has bought. Both steps are products of sparse
matrices: the counts of common buyers are the customer-by-product matrix times
itself, and the scores are that matrix times the similarities.

The matrices are cut into blocks, and every task multiplies one group of customers
with one block of products in numpy. Pairs of purchases are never written out as
rows, so a customer who bought half of the catalogue costs no more than one row
of a block per product. Counts leave a task as one row per product. A block
holds as many products as fit into a fixed amount of memory next to the whole
catalogue, so larger catalogues make more tasks, not larger ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.operators.joins import join_spread
from shopscope.operators.materialize import materialize
from shopscope.session import tune
from shopscope.sources.tables import load_tables

TOP = 5
# Cells of a block of similarities, and customers multiplied at once.
CELLS = 1 << 24
# Purchases of a group of customers: at most, and where tasks would stay idle otherwise. Every group reads all similarities.
PURCHASES, FEW_PURCHASES = 1_000_000, 20_000
_ROWS = 1024


def purchases(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_sku) of known customers."""
    rows = sales.where("customer_id is not null").select("customer_id", "product_sku")
    # Without repeats, no account has more rows than the catalogue has products, so the join needs no copies of the customers.
    return rows.distinct().join(customers.select("customer_id"), "customer_id", "left_semi")


def _lists(values: np.ndarray, rows: np.ndarray, count: int) -> pa.ListArray:
    """A list column of `count` rows; values come in order of the rows they belong to."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)), pa.array(values))


def _customer_blocks(customers: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int, dtype: type):
    """Dense blocks of the customer-by-product matrix, each with the customers of its rows."""
    names, row = np.unique(customers, return_inverse=True)
    order = np.argsort(row, kind="stable")
    row, columns, values = row[order], columns[order], values[order]
    for at in range(0, len(names), _ROWS):
        first, last = np.searchsorted(row, [at, at + _ROWS])
        block = np.zeros((min(_ROWS, len(names) - at), width), dtype)
        block[row[first:last] - at, columns[first:last]] = values[first:last]
        yield names[at : at + _ROWS], block


def _common_buyers(rows: pa.Table) -> pa.Table:
    """Per product of the task's block: how many of the task's customers bought it together with each other product."""
    keys, column = np.unique(rows.column("product").to_numpy(), return_inverse=True)
    home, block = rows.column("home").to_numpy(), rows.column("block")[0].as_py()
    own = np.unique(column[home == block])
    total = np.zeros((len(own), len(keys)), np.int32)
    ones = np.ones(len(column), np.float32)
    for _, bought in _customer_blocks(rows.column("customer_id").to_numpy(), column, ones, len(keys), np.float32):
        total += (bought[:, own].T @ bought).astype(np.int32)
    row, other = np.nonzero(total)
    return pa.table({"product": keys[own], "others": _lists(keys[other], row, len(own)), "buyers": _lists(total[row, other].astype(np.int64), row, len(own))})


def _added_up(rows: pa.Table) -> pa.Table:
    """The counts of several tasks as one row per product."""
    lists = rows.column("others").combine_chunks()
    product = np.repeat(rows.column("product").to_numpy(), lists.value_lengths().to_numpy())
    other, buyers = lists.flatten().to_numpy(), rows.column("buyers").combine_chunks().flatten().to_numpy()
    order = np.lexsort((other, product))
    product, other, buyers = product[order], other[order], buyers[order]
    fresh = np.flatnonzero(np.append(True, (product[1:] != product[:-1]) | (other[1:] != other[:-1])))
    product, other, buyers = product[fresh], other[fresh], np.add.reduceat(buyers, fresh)
    names, row = np.unique(product, return_inverse=True)
    return pa.table({"product": names, "others": _lists(other, row, len(names)), "buyers": _lists(buyers, row, len(names))})


def _best_of_block(top: int):
    def score(bought: pa.Table, offered: pa.Table) -> pa.Table:
        found: dict[str, list] = {"customer_id": [], "product_sku": [], "score": []}
        if len(bought) and len(offered):
            # Columns lie in the order of their names, so the first of equal scores wins.
            offered = offered.take(pa.array(np.argsort(np.array([s.encode() for s in offered.column("product_sku").to_pylist()], object))))
            names = np.array(offered.column("product_sku").to_pylist(), object)
            keys, column = np.unique(bought.column("product").to_numpy(), return_inverse=True)
            lists = offered.column("others").combine_chunks()
            at = np.repeat(np.arange(len(offered)), lists.value_lengths().to_numpy())
            other, buyers = lists.flatten().to_numpy(), offered.column("buyers").combine_chunks().flatten().to_numpy()
            place = np.minimum(np.searchsorted(keys, other), len(keys) - 1)
            use = keys[place] == other
            similar = np.zeros((len(keys), len(names)))
            similar[place[use], at[use]] = (buyers / np.sqrt(offered.column("n").to_numpy())[at])[use]
            own = np.searchsorted(keys, offered.column("product").to_numpy())
            owned = (own < len(keys)) & (keys[np.minimum(own, len(keys) - 1)] == offered.column("product").to_numpy())
            weights = 1 / np.sqrt(bought.column("n").to_numpy())
            for customers, block in _customer_blocks(bought.column("customer_id").to_numpy(), column, weights, len(keys), np.float64):
                scores = np.floor(block @ similar * 1e6 + 0.5) / 1e6
                scores[:, owned] *= block[:, own[owned]] == 0
                for _ in range(min(top, len(names))):
                    best = scores.argmax(axis=1)
                    value = scores[np.arange(len(best)), best]
                    some = value > 0
                    found["customer_id"].append(customers[some])
                    found["product_sku"].append(names[best[some]])
                    found["score"].append(value[some])
                    scores[np.arange(len(best)), best] = 0
        parts = {name: np.concatenate(values) if values else np.zeros(0) for name, values in found.items()}
        types = {"customer_id": pa.int64(), "product_sku": pa.string(), "score": pa.float64()}
        return pa.table({name: pa.array(values, types[name]) for name, values in parts.items()})

    return score


def recommend(bought: DataFrame, top: int = TOP, cells: int = CELLS) -> DataFrame:
    """(customer_id, rank, product_sku, score) from distinct purchases (customer_id, product_sku).

    Each customer gets the `top` products with the highest scores among those not
    bought yet; equal scores, rounded to 6 decimals, go by product_sku. Products
    that share no buyer with the customer's purchases are left out.
    """
    spark = bought.sparkSession
    bought = materialize(bought, "purchases")
    products = materialize(bought.groupBy("product_sku").agg(F.count(F.lit(1)).alias("n")), "catalogue")
    catalogue, rows = products.count(), bought.count()
    blocks = math.ceil(catalogue / max(1, cells // max(1, catalogue)))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, rows // PURCHASES, min(partitions, rows // FEW_PURCHASES))
    key = F.xxhash64("product_sku")
    products = products.select("product_sku", "n", key.alias("product"), F.pmod(F.xxhash64("product_sku", F.lit(1)), F.lit(max(1, blocks))).cast("int").alias("home"))
    # A popular product may be in a large part of all purchases.
    named = join_spread(bought, products, ["product_sku"], ["customer_id"])
    dealt = named.select(
        "customer_id", "product", "n", "home",
        F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("block"),
    )
    dealt = materialize(dealt, "customer_groups")
    packed = "product long, others array<long>, buyers array<long>"
    partial = dealt.repartition(groups, "group", "block").groupBy("group", "block").applyInArrow(_common_buyers, packed)
    slices = partial.groupBy(F.pmod("product", F.lit(partitions)).alias("slice"))
    common = materialize(slices.applyInArrow(_added_up, packed).join(products, "product"), "common_buyers")
    offered = common.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumnRenamed("home", "block")
    left, right = (t.repartition(groups, "group", "block").groupBy("group", "block") for t in (dealt, offered))
    best = left.cogroup(right).applyInArrow(_best_of_block(top), "customer_id long, product_sku string, score double")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_sku"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("customer_id", "rank", "product_sku", "score")


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for every customer that buyers of the same products also bought."""
    tune(spark)
    tables = load_tables(spark, data_dir)
    return recommend(purchases(tables.online_sales, tables.customers_data))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, product_sku FROM online_sales
  WHERE customer_id IN (SELECT customer_id FROM customers_data)
), popularity AS (
  SELECT product_sku, COUNT(*) AS n FROM bought GROUP BY product_sku
), similarity AS (
  SELECT a.product_sku AS p, b.product_sku AS q, COUNT(*) / SQRT(ANY_VALUE(x.n) * ANY_VALUE(y.n)) AS similarity
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_sku <> b.product_sku
  JOIN popularity x ON x.product_sku = a.product_sku JOIN popularity y ON y.product_sku = b.product_sku
  GROUP BY a.product_sku, b.product_sku
), scores AS (
  SELECT o.customer_id, s.p AS product_sku, ROUND(SUM(s.similarity), 6) AS score
  FROM bought o JOIN similarity s ON s.q = o.product_sku
  WHERE NOT EXISTS (SELECT 1 FROM bought i WHERE i.customer_id = o.customer_id AND i.product_sku = s.p)
  GROUP BY o.customer_id, s.p
)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_sku) AS INTEGER) AS rank, product_sku, score
FROM scores WHERE score > 0
QUALIFY rank <= 5
"""
