"""Products that customers buy one after another, in separate purchases.

A sequence is two or three products bought on strictly later dates, each within
30 days of the one before. A sequence can only be frequent if all its parts are,
so products are counted first, then pairs of frequent products, then triples
whose two pairs are frequent.

Most customers buy now and then. A task lists the nearby purchases of many such
customers at once. A customer with many nearby purchases is instead a small table
of purchase dates and frequent products, and one matrix product tells which
sequences they follow. So a customer with a purchase every day costs no more than
that table. Either way each customer counts once per sequence, however often they
bought. Tasks add up their counts before the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize
from shopscope.session import tune
from shopscope.sources.tables import load_tables

GAP_DAYS = 30
MIN_SHARE = 0.02
# Sequences that a task holds before it adds them up.
_HELD = 2_000_000
# Pairs of nearby purchases up to which a customer is listed with others, and those of one list.
_FEW_NEAR = 1_000
_LISTED = 100_000


def dated_purchases(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_sku, transaction_date) of known customers."""
    rows = sales.where("customer_id is not null and transaction_date is not null").select("customer_id", "product_sku", "transaction_date")
    # Repeats go first; Spark splits the rest of a large account in the join, so that needs no copies of the customers.
    return rows.distinct().join(customers.select("customer_id"), "customer_id", "left_semi")


def _near_dates(bought: np.ndarray, days: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Per purchase date, what was bought within the gap before it and after it."""
    upto = np.vstack([np.zeros((1, bought.shape[1]), np.int64), np.cumsum(bought, axis=0, dtype=np.int64)])
    at = np.arange(len(days))
    before = upto[at] - upto[np.searchsorted(days, days - gap)]
    after = upto[np.searchsorted(days, days + gap, side="right")] - upto[at + 1]
    return before > 0, after > 0


def followed(days: np.ndarray, products: np.ndarray, gap: int, size: int, pairs: np.ndarray | None) -> np.ndarray:
    """Codes of the sequences that one customer follows: pairs, or triples made of the given pairs.

    The code of a sequence is its products as digits to the base `size`.
    """
    dates, row = np.unique(days, return_inverse=True)
    own, column = np.unique(products, return_inverse=True)
    bought = np.zeros((len(dates), len(own)), bool)
    bought[row, column] = True
    before, after = _near_dates(bought, dates, gap)
    if pairs is None:
        first, second = np.nonzero(bought.T.astype(np.float32) @ after.astype(np.float32))
        return own[first] * size + own[second]
    allowed, found = pairs[np.ix_(own, own)], []
    for middle in np.flatnonzero(allowed.any(axis=0) & allowed.any(axis=1)):
        then = bought[:, middle]
        first, last = np.flatnonzero(allowed[:, middle]), np.flatnonzero(allowed[middle])
        a, b = np.nonzero(before[then][:, first].T.astype(np.float32) @ after[then][:, last].astype(np.float32))
        found.append((own[first[a]] * size + own[middle]) * size + own[last[b]])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _nearby(customers: np.ndarray, days: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each purchase's later ones of the same customer begin, and how many of them are within the gap.

    Purchases are in order of customer, numbered from 0, and date.
    """
    # One time line for all: the customers' dates follow each other, more than a gap apart.
    time = customers * (days.max() - days.min() + gap + 1) + days - days.min()
    later = np.searchsorted(time, time, side="right")
    return later, np.searchsorted(time, time + gap, side="right") - later


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each range's number, once per member, and the members start, start + 1, ... of all ranges."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[owner]


def _followed_by_many(customers: np.ndarray, products: np.ndarray, later: np.ndarray, near: np.ndarray, size: int, pairs: np.ndarray | None) -> np.ndarray:
    """Codes as in `followed`, over many customers at once, each code once per customer who follows it.

    Purchases are in order of customer and date. Those within the gap after
    purchase i are the `near[i]` purchases from `later[i]` on. Customers are
    numbered from 0.
    """
    first, second = _ranges(later, near)
    if pairs is None:
        codes, base = products[first] * size + products[second], size**2
    else:
        allowed = pairs[products[first], products[second]]
        first, second = first[allowed], second[allowed]
        # `first` ascends, so the pairs that go on from a purchase are neighbours.
        begin, end = np.searchsorted(first, second), np.searchsorted(first, second, side="right")
        pair, longer = _ranges(begin, end - begin)
        codes, base = (products[first[pair]] * size + products[second[pair]]) * size + products[second[longer]], size**3
        first = first[pair]
    return np.unique(customers[first] * base + codes) % base


def _count_sequences(gap: int, size: int, pairs: np.ndarray | None):
    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("customer_id", "ascending"), ("day", "ascending")])
        customers, days, products = (rows.column(c).to_numpy() for c in ("customer_id", "day", "product"))
        cuts = np.array([0, *(np.flatnonzero(np.diff(customers)) + 1), len(rows)])
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        held: list[np.ndarray] = []

        def add_up() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([codes, *held])
            weights = np.concatenate([counts, np.ones(len(every) - len(codes), np.int64)])
            found, place = np.unique(every, return_inverse=True)
            return found, np.bincount(place, weights, len(found)).astype(np.int64)

        number = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        later, near = _nearby(number, days, gap)
        upto = np.concatenate([[0], np.cumsum(near)])[cuts]
        # Customers with many nearby purchases, and the end.
        alone = np.append(np.flatnonzero(np.diff(upto) > _FEW_NEAR), len(cuts) - 1)

        a = 0
        while a < len(cuts) - 1:
            b = min(alone[np.searchsorted(alone, a)], np.searchsorted(upto, upto[a] + _LISTED, side="right") - 1)
            if b > a:
                own = slice(cuts[a], cuts[b])
                held.append(_followed_by_many(number[own] - a, products[own], later[own] - cuts[a], near[own], size, pairs))
            else:
                b = a + 1
                own = slice(cuts[a], cuts[b])
                held.append(followed(days[own], products[own], gap, size, pairs))
            a = b
            if sum(map(len, held)) > _HELD:
                codes, counts = add_up()
                held.clear()
        codes, counts = add_up()
        return pa.table({"code": codes, "customers": counts})

    return count


def purchase_sequences(purchases: DataFrame, gap_days: int = GAP_DAYS, min_share: float = MIN_SHARE) -> DataFrame:
    """(products, customers, support, next_rate) of every sequence that enough customers follow.

    Enough is the given share of all customers with a purchase, and two at
    least. next_rate is the share of those who follow the sequence without its
    last product and then also buy that.
    """
    spark = purchases.sparkSession
    purchases = materialize(purchases, "dated_purchases")
    total = purchases.select("customer_id").distinct().count()
    # A share that is a whole number of customers counts as reached.
    least = max(2, math.ceil(min_share * total - 1e-9))
    bought = purchases.groupBy("product_sku").agg(F.count_distinct("customer_id").alias("customers")).where(F.col("customers") >= least)
    # Each frequent product takes a fixed share of all customers, so there are few.
    names = sorted((r.product_sku, r.customers) for r in bought.collect())
    size = len(names)
    known = spark.createDataFrame([(sku, i, n) for i, (sku, n) in enumerate(names)], "product_sku string, product long, buyers long")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    day, group = F.unix_date("transaction_date").cast("long"), F.pmod(F.xxhash64("customer_id"), F.lit(4 * partitions)).alias("group")
    table = purchases.join(F.broadcast(known), "product_sku").select("customer_id", day.alias("day"), "product", group)
    table = materialize(table.repartition(4 * partitions, "group"), "frequent_purchases")

    def counts(pairs: np.ndarray | None) -> DataFrame:
        found = table.groupBy("group").applyInArrow(_count_sequences(gap_days, size, pairs), "code long, customers long")
        return materialize(found.groupBy("code").agg(F.sum("customers").alias("customers")).where(F.col("customers") >= least), "sequences")

    def digit(place: int) -> Column:
        return F.floor(F.col("code") / F.lit(max(size, 1) ** place)).cast("long") % max(size, 1)

    def sku(product: Column) -> Column:
        return F.element_at(F.array(*[F.lit(name) for name, _ in names]), product.cast("int") + 1) if names else F.lit("")

    pairs = counts(None)
    frequent = np.zeros((size, size), bool)
    codes = np.array([r.code for r in pairs.select("code").collect()], np.int64)
    frequent[codes // max(size, 1), codes % max(size, 1)] = True
    first = known.select(F.col("product").alias("prefix"), F.col("buyers").alias("before"))
    second = pairs.select(F.col("code").alias("prefix"), F.col("customers").alias("before"))
    triples = counts(frequent)
    rows = pairs.withColumn("prefix", digit(1)).join(first, "prefix").withColumn("products", F.array(sku(digit(1)), sku(digit(0))))
    longer = triples.withColumn("prefix", F.floor(F.col("code") / max(size, 1)).cast("long")).join(second, "prefix")
    rows = rows.unionByName(longer.withColumn("products", F.array(sku(digit(2)), sku(digit(1)), sku(digit(0)))))
    return rows.select("products", "customers", (F.col("customers") / F.lit(total)).alias("support"), (F.col("customers") / F.col("before")).alias("next_rate"))


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two or three products that at least 2% of customers buy one after another."""
    tune(spark)
    tables = load_tables(spark, data_dir)
    return purchase_sequences(dated_purchases(tables.online_sales, tables.customers_data))
