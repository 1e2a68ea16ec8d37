"""Life stages of customers, from a hidden Markov model of monthly purchases.

Every month a customer is in one of three hidden stages, from dormant to
frequent buyer. A stage decides how likely no, one or several purchase days are,
and which stage comes next. One model covers all customers and is fitted by
expectation-maximisation: each round works out, under the present model, how
often every start, move and observation is expected, and these counts become
the next model.

Customers with the same history have the same probabilities, so the rounds run
over the distinct histories with their number of customers. Tasks add up the
expected counts of their histories in numpy, and 21 sums reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.joins import join_spread, one_row
from shopscope.operators.materialize import materialize
from shopscope.session import tune
from shopscope.sources.sinks import published
from shopscope.sources.tables import load_tables

ROUNDS = 100


@dataclass(frozen=True)
class StageModel:
    """Probabilities of the first stage, of moves (from, to), and of 0, 1 or 2 purchase days (stage, days)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


START = StageModel(
    start=np.full(3, 1 / 3),
    move=np.full((3, 3), 0.05) + 0.85 * np.eye(3),
    emit=np.array([[0.9, 0.08, 0.02], [0.5, 0.4, 0.1], [0.2, 0.4, 0.4]]),
)


def monthly_histories(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, history): one digit per month from the first purchase to the data's last month.

    A digit is 0, 1 or 2 for no, one or several purchase days.
    """
    dates = sales.where("customer_id is not null and transaction_date is not null").select("customer_id", "transaction_date")
    # Without repeats, no account has more rows than the calendar has days, so the join needs no copies of the customers.
    known = materialize(dates.distinct().join(customers.select("customer_id"), "customer_id", "left_semi"), "purchase_dates")
    month = F.year("transaction_date") * 12 + F.month("transaction_date")
    monthly = known.groupBy("customer_id", month.alias("month")).agg(F.least(F.count(F.lit(1)), F.lit(2)).cast("string").alias("digit"))
    last = one_row(known.agg(F.max(month).alias("last")))
    bought = monthly.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "digit"))).alias("digits"), F.min("month").alias("first"))
    digits = F.transform(F.sequence("first", "last"), lambda m: F.coalesce(F.try_element_at("digits", m), F.lit("0")))
    return bought.crossJoin(last).select("customer_id", F.array_join(digits, "").alias("history"))


def _observed(histories: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Histories as rows of digits that end in the last column, and their lengths."""
    sizes = np.array([len(h.as_py()) for h in histories])
    width = int(sizes.max(initial=1))
    digits = np.frombuffer("".join(h.as_py().rjust(width, "0") for h in histories).encode(), np.uint8).reshape(-1, width) - ord("0")
    return digits, sizes


def _forward(digits: np.ndarray, sizes: np.ndarray, model: StageModel) -> np.ndarray:
    """Stage probabilities per history and month, given the months up to it; zero before the first."""
    count, width = digits.shape
    seen = np.zeros((width, count, 3))
    for month in range(width):
        before = seen[month - 1] @ model.move if month else np.zeros((count, 3))
        before[sizes == width - month] = model.start
        chance = before * model.emit.T[digits[:, month]]
        total = chance.sum(axis=1, keepdims=True)
        seen[month] = np.divide(chance, total, out=np.zeros_like(chance), where=total > 0)
    return seen


def expected_counts(digits: np.ndarray, sizes: np.ndarray, customers: np.ndarray, model: StageModel) -> StageModel:
    """Expected number of starts, moves and observations over all customers."""
    count, width = digits.shape
    seen, after = _forward(digits, sizes, model), np.ones((count, 3))
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 3))
    for month in range(width - 1, -1, -1):
        now = seen[month] * after
        total = now.sum(axis=1, keepdims=True)
        live = (sizes >= width - month)[:, None]
        now = np.divide(now, total, out=np.zeros_like(now), where=live & (total > 0)) * customers[:, None]
        for digit in range(3):
            emit[:, digit] += now[digits[:, month] == digit].sum(axis=0)
        start += now[sizes == width - month].sum(axis=0)
        if month:
            ahead = model.emit.T[digits[:, month]] * after
            pairs = seen[month - 1][:, :, None] * model.move * ahead[:, None, :]
            total = pairs.sum(axis=(1, 2), keepdims=True)
            move += (np.divide(pairs, total, out=np.zeros_like(pairs), where=total > 0) * customers[:, None, None]).sum(axis=0)
            after = ahead @ model.move.T
            after /= np.maximum(after.sum(axis=1, keepdims=True), 1e-300)
    return StageModel(start, move, emit)


def _shares(counts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rows of counts as probabilities; a row without counts stays as it was."""
    total = counts.sum(axis=-1, keepdims=True)
    return np.where(total > 0, counts / np.where(total > 0, total, 1), before)


def fit_stages(histories: DataFrame, rounds: int = ROUNDS, model: StageModel = START) -> StageModel:
    """The model after the given rounds over histories(history, customers)."""
    names = [f"c{i}" for i in range(21)]

    def count(present: StageModel):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(21)
            for batch in batches:
                if len(batch):
                    found = expected_counts(*_observed(batch.column("history")), batch.column("customers").to_numpy(), present)
                    total += np.concatenate([found.start, found.move.ravel(), found.emit.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in total], names=names)

        return add_up

    for _ in range(rounds):
        sums = histories.mapInArrow(count(model), ", ".join(f"{n} double" for n in names)).agg(*[F.sum(n) for n in names]).first()
        counts = np.array([x or 0.0 for x in sums])
        model = StageModel(_shares(counts[:3], model.start), _shares(counts[3:12].reshape(3, 3), model.move), _shares(counts[12:].reshape(3, 3), model.emit))
    return model


def model_table(spark: SparkSession, model: StageModel) -> DataFrame:
    """The model's probabilities, one row each."""
    rows = [("start", None, i + 1, float(p)) for i, p in enumerate(model.start)]
    rows += [("move", i + 1, j + 1, float(p)) for i, line in enumerate(model.move) for j, p in enumerate(line)]
    rows += [("purchase_days", i + 1, j, float(p)) for i, line in enumerate(model.emit) for j, p in enumerate(line)]
    return spark.createDataFrame(rows, "kind string, stage int, value int, probability double")


def place_customers(histories: DataFrame, distinct: DataFrame, model: StageModel) -> DataFrame:
    """Per customer: months observed, likeliest stage in the last month, and the probabilities of all three."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                digits, sizes = _observed(batch.column("history"))
                last = _forward(digits, sizes, model)[-1]
                columns = [sizes.astype(np.int32), (last.argmax(axis=1) + 1).astype(np.int32), *np.round(last, 4).T]
                yield pa.RecordBatch.from_arrays([batch.column("history"), *map(pa.array, columns)], names=["history", "months", "stage", "p1", "p2", "p3"])

    placed = distinct.select("history").mapInArrow(place, "history string, months int, stage int, p1 double, p2 double, p3 double")
    # Many customers bought once and never again, so one history can hold a large part of them.
    return join_spread(histories, placed, ["history"], ["customer_id"]).drop("history")


def customer_life_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's present life stage; the fitted model is written as the table life_stage_model."""
    tune(spark)
    tables = load_tables(spark, data_dir)
    histories = materialize(monthly_histories(tables.online_sales, tables.customers_data), "histories")
    distinct = materialize(histories.groupBy("history").agg(F.count(F.lit(1)).alias("customers")), "distinct_histories")
    model = fit_stages(distinct)
    published(model_table(spark, model), "life_stage_model")
    return place_customers(histories, distinct, model)
