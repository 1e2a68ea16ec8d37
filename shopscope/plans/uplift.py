"""How many more units a line sells because its coupon was used.

Customers who use coupons differ from those who don't, and so do the products and
months they use them for. Two models per category take this into account. One
gives each line the probability that its coupon is used, the other the quantity to
expect with and without the coupon; both know the month, the price, the
customer's gender and how often the customer has bought before. The estimate
corrects the second model by its errors, weighted by the first, and is right if
either model is (augmented inverse-probability weighting).

Both models are solved from sums over the lines. Each pass over the data adds up
one small matrix per category in the tasks, and only those sums reach Spark's
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize
from shopscope.plans.conformed import conform_sales
from shopscope.session import tune
from shopscope.sources.tables import load_tables

STEPS = 25
# Probabilities of coupon use are kept this far from 0 and 1, so that no single line decides the result.
LEAST_CHANCE = 0.01
# Keeps the coefficients finite where a month has only used or only unused coupons.
_RIDGE = 0.1


def coupon_lines(lines: DataFrame) -> DataFrame:
    """Lines that had a coupon on offer: used (0 or 1), quantity, and what may have led to both."""
    dates = lines.where("transaction_date is not null").select("customer_id", "transaction_date").distinct()
    # Numbering the few dates of a customer, not the lines, keeps large accounts out of one task.
    earlier = dates.withColumn("earlier", F.row_number().over(Window.partitionBy("customer_id").orderBy("transaction_date")) - 1)
    offered = lines.where("coupon_code is not null and transaction_date is not null and quantity is not null and avg_price is not null")
    month = (F.year("transaction_date") * 12 + F.month("transaction_date")).alias("month")
    used = (F.coalesce("coupon_status", F.lit("used")) == "used").cast("int").alias("used")
    columns = ["product_category", month, F.col("avg_price").cast("double").alias("price"), "gender", "earlier", used, F.col("quantity").cast("double")]
    return offered.join(earlier, ["customer_id", "transaction_date"]).select(*columns)


def _design(rows: pa.Table, months: list[int]) -> np.ndarray:
    """What the models know of every line, one row each."""
    price, earlier = np.log1p(np.maximum(rows.column("price").to_numpy(), 0)), np.log1p(rows.column("earlier").to_numpy())
    gender = np.array(rows.column("gender").to_pylist(), object)
    parts = [np.ones(len(rows)), price, price**2, earlier, earlier**2, gender == "F", gender == "M"]
    parts += [rows.column("month").to_numpy() == m for m in months[1:]]
    return np.stack([np.asarray(p, float) for p in parts], axis=1)


def _sums(lines: DataFrame, months: list[int], measure: Callable[[str, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> dict[str, np.ndarray]:
    """Per category, the sum of what measure(category, design, used, quantity) gives for parts of its lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            names = np.array(table.column("product_category").to_pylist(), object)
            for name in set(names.tolist()):
                rows = table.filter(pa.array(names == name))
                found = measure(name, _design(rows, months), rows.column("used").to_numpy().astype(float), rows.column("quantity").to_numpy())
                totals[name] = totals[name] + found if name in totals else found
        for name, values in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([values.tolist()], pa.list_(pa.float64()))], names=["category", "parts"])

    cells = lines.mapInArrow(run, "category string, parts array<double>").select("category", F.posexplode("parts").alias("i", "value"))
    sums: dict[str, dict[int, float]] = {}
    for category, i, value in cells.groupBy("category", "i").agg(F.sum("value")).collect():
        sums.setdefault(category, {})[i] = value
    return {category: np.array([values[i] for i in range(len(values))]) for category, values in sums.items()}


def _chance(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))


def _fit_use(lines: DataFrame, months: list[int], categories: list[str]) -> dict[str, np.ndarray]:
    """Per category, the logistic model of coupon use, by Newton steps."""
    width = 6 + max(1, len(months))
    weights = {c: np.zeros(width) for c in categories}
    for _ in range(STEPS):

        def slopes(category: str, design: np.ndarray, used: np.ndarray, quantity: np.ndarray) -> np.ndarray:
            chance = _chance(design, weights[category])
            return np.concatenate([((design * (chance * (1 - chance))[:, None]).T @ design).ravel(), design.T @ (used - chance)])

        moved = 0.0
        for category, sums in _sums(lines, months, slopes).items():
            bend, pull = sums[: width**2].reshape(width, width), sums[width**2 :] - _RIDGE * weights[category]
            step = np.linalg.solve(bend + _RIDGE * np.eye(width), pull)
            # Steps of limited length keep a nearly certain month from overshooting.
            step /= max(1.0, np.abs(step).max() / 4)
            weights[category] = weights[category] + step
            moved = max(moved, float(np.abs(step).max()))
        if moved < 1e-5:
            return weights
    raise RuntimeError(f"the models of coupon use did not settle in {STEPS} steps")


def coupon_uplift(lines: DataFrame) -> DataFrame:
    """(product_category, lines, used_lines, plain_difference, effect, std_error) from coupon_lines().

    One row per category with both used and unused coupons. effect is the mean
    change in quantity that using the coupon causes, over all lines.
    """
    spark = lines.sparkSession
    lines = materialize(lines, "coupon_lines")
    months = [r.month for r in lines.select("month").distinct().orderBy("month").collect()]
    width = 6 + max(1, len(months))

    def quantities(category: str, design: np.ndarray, used: np.ndarray, quantity: np.ndarray) -> np.ndarray:
        parts = [np.array([len(used), used.sum(), quantity @ used, quantity @ (1 - used)])]
        for arm in (used, 1 - used):
            parts += [((design * arm[:, None]).T @ design).ravel(), design.T @ (quantity * arm)]
        return np.concatenate(parts)

    found = {c: s for c, s in _sums(lines, months, quantities).items() if 0 < s[1] < s[0]}
    schema = "product_category string, lines long, used_lines long, plain_difference double, effect double, std_error double"
    if not found:
        return spark.createDataFrame([], schema)
    expected = {}
    for category, sums in found.items():
        arms = sums[4:].reshape(2, width**2 + width)
        expected[category] = [np.linalg.pinv(a[: width**2].reshape(width, width), rcond=1e-10, hermitian=True) @ a[width**2 :] for a in arms]
    lines = lines.where(F.col("product_category").isin(list(found)))
    use = _fit_use(lines, months, list(found))

    def effects(category: str, design: np.ndarray, used: np.ndarray, quantity: np.ndarray) -> np.ndarray:
        chance = np.clip(_chance(design, use[category]), LEAST_CHANCE, 1 - LEAST_CHANCE)
        with_coupon, without = (design @ w for w in expected[category])
        gain = with_coupon - without + used * (quantity - with_coupon) / chance - (1 - used) * (quantity - without) / (1 - chance)
        return np.array([gain.sum(), (gain**2).sum()])

    rows = []
    for category, (gain, squares) in _sums(lines, months, effects).items():
        count, used, sold, others = found[category][:4]
        spread = max(squares / count - (gain / count) ** 2, 0.0)
        plain = sold / used - others / (count - used)
        rows.append((category, int(count), int(used), float(plain), float(gain / count), float(np.sqrt(spread / count))))
    return spark.createDataFrame(rows, schema)


def coupon_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What using a coupon adds to the quantity of a line, per category."""
    tune(spark)
    return coupon_uplift(coupon_lines(conform_sales(load_tables(spark, data_dir))[0]))
