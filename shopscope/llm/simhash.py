"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits. Every shingle of four words, repeats included, votes
with the bits of its hash, and a bit is set if more than half of the votes say
so. Similar documents get fingerprints that differ in few bits.

Two fingerprints that differ in at most r bits have population counts (numbers
of set bits) that differ by at most r. The distinct fingerprints are therefore
laid out in tiles of equal population count, and only tiles whose counts lie
within the radius are paired. Within a pair, the population counts of the four
quarters of a fingerprint rule out most comparisons in the same way. What is
left is compared by exclusive-or and bit counts in numpy, so no pair within the
radius is ever missed. A pair of tiles reports only links that join two of its
groups, so a dense cluster gives as many links as it has members.

Tiles have a bounded size whatever the data, and each is one row. The number of
comparisons still grows with the square of the number of distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.components import connected_components
from shopscope.llm.packed import bucket_count
from shopscope.llm.tables import corpus_table
from shopscope.operators.joins import join_spread
from shopscope.operators.materialize import materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Fingerprints of one tile, on average at most.
TILE = 1 << 16
# Shingles whose bits are counted at once, and comparisons made at once.
_VOTES = 1 << 16
_COMPARED = 1 << 18


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; A-Z count as a-z, and a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[min(size, len(words)) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last)], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _VOTES):
        part = hashes[at : at + _VOTES].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])


class _Cells:
    """The fingerprints of a tile in order of their quarters' population counts."""

    def __init__(self, values: np.ndarray):
        quarters = np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        self.order = np.lexsort(quarters.T)
        self.values, quarters = values[self.order], quarters[self.order]
        fresh = np.ones(len(values), bool)
        fresh[1:] = (quarters[1:] != quarters[:-1]).any(axis=1)
        self.first = np.flatnonzero(fresh)
        self.counts = quarters[self.first]
        self.sizes = np.diff(np.append(self.first, len(values)))


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes into a and b of all pairs that differ in at most radius bits, in parts."""
    left, right = _Cells(a), _Cells(b)
    for first, size, counts in zip(left.first, left.sizes, left.counts):
        near = np.abs(right.counts - counts).sum(axis=1) <= radius
        others = np.flatnonzero(np.repeat(near, right.sizes))
        if not len(others):
            continue
        values, rows = right.values[others], max(1, _COMPARED // len(others))
        for at in range(first, first + size, rows):
            part = left.values[at : min(at + rows, first + size)]
            i, j = np.nonzero(np.bitwise_count(part[:, None] ^ values) <= radius)
            if len(i):
                yield left.order[at + i], right.order[others[j]]


def joining_links(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect whatever close pairs of a and b connect, at most one per member."""
    values = np.concatenate([a, b])
    groups, links = np.arange(len(values)), []
    for i, j in close_pairs(a, b, radius):
        j = j + len(a)
        while True:
            left, right = groups[i], groups[j]
            apart = left != right
            if not apart.any():
                break
            i, j = i[apart], j[apart]
            target = np.arange(len(values))
            np.minimum.at(target, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
            moved = np.flatnonzero(target != np.arange(len(values)))
            links.append(np.stack([values[moved], values[target[moved]]]))
            while (target != target[target]).any():
                target = target[target]
            groups = target[groups]
    return np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.uint64)


def _compare_tiles(radius: int):
    def compare(pair: pa.Table) -> pa.Table:
        tiles = [np.ascontiguousarray(row.values.to_numpy()).view(np.uint64) for row in pair.column("members")]
        a, b = joining_links(tiles[0], tiles[-1], radius).view(np.int64)
        return pa.table({"a": a, "b": b})

    return compare


def close_fingerprints(distinct: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """(a, b) links between the values of distinct(fingerprint), enough to connect all that lie within the radius."""
    spark = distinct.sparkSession
    bits = F.bit_count("fingerprint")
    sizes = {r.bits: r.n for r in distinct.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n")).collect()}
    tiles = [-(-sizes.get(i, 0) // tile) for i in range(65)]
    first = np.append(0, np.cumsum(tiles))
    # Tiles are numbered by population count, so the partners of a tile are a range.
    ranges = [(int(first[i]), max(1, tiles[i]), int(first[max(0, i - radius)]), int(first[min(64, i + radius) + 1]) - 1) for i in range(65)]
    at, count, low, high = (F.element_at(F.array(*[F.lit(r[k]) for r in ranges]), bits + 1) for k in range(4))
    number = at + F.pmod(F.xxhash64("fingerprint"), count).cast("int")
    laid = distinct.groupBy(number.alias("tile"), low.alias("low"), high.alias("high")).agg(F.collect_list("fingerprint").alias("members"))
    met = laid.select("tile", "members", F.explode(F.sequence("low", "high")).alias("other"))
    pairs = met.select(F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"), "members")
    # A pair is little data and much work, so the tasks are spread whatever their size.
    dealt = pairs.repartition(4 * bucket_count(spark), "x", "y")
    return dealt.groupBy("x", "y").applyInArrow(_compare_tiles(radius), "a long, b long")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """One row per row of docs: its integer id, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest id reachable over links between fingerprints
    that differ in at most radius bits, the row's own included. Null and blank
    texts have fingerprint 0 and link like any other. Rows with a null id are
    kept, but name no component. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = materialize(texts.mapInArrow(_fingerprints, "id long, fingerprint long"), "fingerprints")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct_fingerprints")
    labels = connected_components(close_fingerprints(distinct.select("fingerprint"), radius)).withColumnRenamed("id", "fingerprint")
    named = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = named.groupBy("label").agg(F.min("smallest").alias("component_id"))
    components = named.join(smallest, "label").select("fingerprint", "component_id")
    rows = join_spread(found, components, ["fingerprint"], ["id"])
    return rows.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the component of close fingerprints it belongs to."""
    return simhash_components(corpus_table(spark, data_dir, "documents"))
