"""Nearest neighbours by vantage-point trees, one per shard.

Vectors are scaled to length one, where the angle between two of them is a
metric and the smallest angle means the largest cosine. A tree splits its
points by their angle to a vantage point, into a near and a far half. A search
skips a half if the triangle inequality puts all its points beyond the
neighbours found so far. `relax` scales that limit: 1 searches exactly, and a
smaller factor skips more halves at some loss of recall.

Every vector is indexed. Queries meet the shards in blocks of fixed size, so
memory per task stays the same as both tables grow. Vectors that are null,
zero, or hold null or non-finite components take no part, and vectors are
compared only with those of the same dimension.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.tables import corpus_table

SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF_ROWS = 512
RELAX = 0.4
# Scores that differ by less are ties while searching; they differ only by rounding.
TIE = 1e-12


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of matching rows, computed the same way for every pair."""
    dot = np.multiply(query, vectors).sum(axis=1)
    return dot / np.sqrt(np.square(query).sum(axis=1) * np.square(vectors).sum(axis=1))


class _Found:
    """The k best candidates of every query so far, nearest first, ties by smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids = query_ids
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)
        self.rows = np.full((len(query_ids), k), -1)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        k = self.scores.shape[1]
        q, c = np.nonzero(scores >= self.scores[queries, -1][:, None] - TIE)
        keep = self.query_ids[queries[q]] != ids[c]
        q, c = q[keep], c[keep]
        touched = np.unique(q)
        q_all = np.concatenate([q, np.repeat(touched, k)])
        old = queries[touched]
        s_all = np.concatenate([scores[q, c], self.scores[old].ravel()])
        i_all = np.concatenate([ids[c], self.ids[old].ravel()])
        r_all = np.concatenate([rows[c], self.rows[old].ravel()])
        order = np.lexsort((i_all, -np.round(s_all, 12), q_all))
        first = np.searchsorted(q_all[order], touched)
        best = order[first[:, None] + np.arange(k)]
        self.scores[old], self.ids[old], self.rows[old] = s_all[best], i_all[best], r_all[best]


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, relax: float = RELAX) -> _Found:
    """Search unit vectors `points` for the k nearest of each unit query, except the query's own id."""
    found = _Found(query_ids, k)
    draw = np.random.default_rng(0)

    def visit(rows: np.ndarray, active: np.ndarray) -> None:
        if not len(active) or not len(rows):
            return
        if len(rows) > LEAF_ROWS:
            vantage = points[rows[draw.integers(len(rows))]]
            angle = np.arccos(np.clip(points[rows] @ vantage, -1, 1))
            split = np.median(angle)
            near, far = rows[angle <= split], rows[angle > split]
            if len(far):
                to_query = np.arccos(np.clip(queries[active] @ vantage, -1, 1))
                inside = to_query <= split
                visit(near, active[inside])
                visit(far, active[~inside])
                limit = relax * np.arccos(np.clip(found.scores[active, -1], -1, 1))
                visit(far, active[inside & (split - to_query <= limit)])
                visit(near, active[~inside & (to_query - split <= limit)])
                return
        found.offer(active, queries[active] @ points[rows].T, ids[rows], rows)

    visit(np.arange(len(points)), np.arange(len(queries)))
    return found


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    ids = table.column("id").to_numpy()
    return ids, vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = RELAX, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors of every query by cosine: query_id, rank from 1, id and score.

    Both tables have the same columns; a vector with the query's own id is
    never its neighbour. Ties go to the smaller id.
    """

    def rows(table: DataFrame) -> DataFrame:
        chosen = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
        return chosen.select("id", F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("dim"))

    points, asked = rows(vectors), rows(queries)
    shards = max(1, -(-points.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        )

    def search_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = {"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)}
        if not len(left) or not len(right):
            return pa.table(empty)
        ids, raw = _matrix(left)
        query_ids, raw_queries = _matrix(right)
        # Of equal vectors only those with the smallest ids can be among k neighbours.
        order = np.lexsort((ids, *raw.T))
        ids, raw = ids[order], raw[order]
        start = np.append(0, np.flatnonzero((raw[1:] != raw[:-1]).any(axis=1)) + 1)
        nth = np.arange(len(ids)) - np.repeat(start, np.diff(np.append(start, len(ids))))
        ids, raw = ids[nth <= k], raw[nth <= k]
        unit = [x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True) for x in (raw, raw_queries)]
        found = search(unit[0], ids, unit[1], query_ids, k, relax)
        query, place = np.nonzero(found.rows >= 0)
        row = found.rows[query, place]
        return pa.table({"query_id": query_ids[query], "id": ids[row], "score": cosines(raw_queries[query], raw[row])})

    keys = ["dim", "shard", "block"]
    left = dealt(points, "shard", shards, "block", blocks).groupBy(*keys)
    right = dealt(asked, "block", blocks, "shard", shards).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(search_shard, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
