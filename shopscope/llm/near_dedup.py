"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Signatures. A document is the set of its five-word shingles, each weighted by
one plus the logarithm of its count. Every shingle starts a Poisson process
whose rate is its weight. Each arrival picks one register at random, and a
register keeps the shingle that reached it first. Two documents then agree in a
register with a probability equal to the probability Jaccard of their weighted
sets, which is the plain Jaccard similarity where no shingle repeats. A document
with repeated shingles gets a second signature with all weights 1, so that it
also meets documents that share its shingles but not its repetitions. A process
stops once its next arrival comes later than the latest of the document's
registers, so most shingles cost one arrival.

Linking. Documents with the same words are collapsed first. Those that agree
in a whole band of registers form a group of candidates. Each group is first
compared with one hub only, the member that shares groups with most documents;
this joins most of a large group of copies in linear time. Members that this
leaves in other classes are then compared with all of their group, block by
block inside the tasks, and only links that join two classes leave a task.
Every link is verified: the full sets of shingles must have a Jaccard
similarity of at least 0.8.

A text of fewer than five words is one shingle. A text without words, or null,
is in a class of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.components import connected_components
from shopscope.llm.packed import lists_of
from shopscope.llm.tables import corpus_table
from shopscope.llm.words import mix, slices, window_hashes, word_hashes
from shopscope.operators.joins import join_spread
from shopscope.operators.materialize import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 32 bands of 6 registers, a pair at the threshold is missed once in 17,000.
BANDS = 32
ROWS = 6
# Members of a group that one task compares with as many others.
BLOCK = 1000


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text, its distinct shingles in order with their counts: bounds, shingles, counts; and a hash of all words."""
    words, first = word_hashes(texts)
    sizes = np.diff(first)
    n = np.where(sizes > 0, np.maximum(sizes - size + 1, 1), 0)
    doc = np.repeat(np.arange(len(sizes)), n)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    found = window_hashes(words, first[doc] + at, np.minimum(size, sizes[doc]))
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    fresh = np.ones(len(doc), dtype=bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    begin = np.flatnonzero(fresh)
    counts = np.diff(np.append(begin, len(doc)))
    bounds = np.searchsorted(doc[begin], np.arange(len(sizes) + 1))
    return bounds, found[begin], counts, window_hashes(words, first[:-1], sizes)


def signatures(bounds: np.ndarray, elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash signature of every weighted set; 0 in all registers of an empty set."""
    sets = len(bounds) - 1
    times = np.full(sets * registers, np.inf)
    kept = np.zeros(sets * registers, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    active, clock, arrival = np.arange(len(elements)), np.zeros(len(elements)), 0
    while len(active):
        arrival += 1
        draw = mix(elements[active] + np.uint64(arrival * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        uniform = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        clock = clock - np.log(uniform) / weights[active]
        slot = owner[active] * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(times, slot, clock)
        won = times[slot] == clock
        kept[slot[won]] = elements[active[won]]
        latest = times.reshape(sets, registers).max(axis=1)
        going = clock < latest[owner[active]]
        active, clock = active[going], clock[going]
    return kept.reshape(sets, registers)


def weights_of(counts: np.ndarray) -> np.ndarray:
    return 1.0 + np.log(counts)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common elements of two non-empty ascending arrays of distinct elements."""
    common = int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))
    return common / (len(a) + len(b) - common)


def _band_keys(bounds: np.ndarray, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key per document and band; equal keys mean that all registers of the band agree."""
    rows = signatures(bounds, elements, weights, BANDS * ROWS).reshape(-1, BANDS, ROWS)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] * np.uint64(0xD6E8FEB86659FD93), len(rows), axis=0)
    for i in range(ROWS):
        keys = mix(keys ^ rows[:, :, i])
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            bounds, found, counts, whole = shingles(part.column("text"), SHINGLE_WORDS)
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            keys = np.tile(_band_keys(bounds, found, weights_of(counts)), 2)
            # Without repeated shingles, both signatures are the same.
            again = np.bincount(owner[counts > 1], minlength=len(sizes)) > 0
            own = again[owner]
            keys[again, BANDS:] = _band_keys(np.append(0, np.cumsum(sizes[again])), found[own], np.ones(np.count_nonzero(own)))
            filled = sizes > 0
            used = np.repeat(filled[:, None], 2 * BANDS, axis=1)
            used[:, BANDS:] &= keys[:, BANDS:] != keys[:, :BANDS]
            ends = np.append(0, np.cumsum(used.sum(axis=1)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(whole.view(np.int64), mask=~filled), lists_of(keys[used].view(np.int64), ends)],
                names=["id", "words", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            bounds, found, _, _ = shingles(part.column("text"), SHINGLE_WORDS)
            # The upper half of a hash tells the shingles of two documents apart, and keeps their order.
            half = (found >> np.uint64(32)).astype(np.uint32) ^ np.uint32(1 << 31)
            yield pa.RecordBatch.from_arrays([part.column("id"), lists_of(half.view(np.int32), bounds)], names=["id", "shingles"])


def _similar(threshold: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("shingles_a"), batch.column("shingles_b"))
            keep = [jaccard(a.values.to_numpy(), b.values.to_numpy()) >= threshold for a, b in sets]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def joining_links(sets: pa.ListArray, labels: np.ndarray, ask: np.ndarray, answer: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links between a member in `ask` and one in `answer` that join two classes, at most one per joined class."""
    bounds = np.append(0, np.cumsum(sets.value_lengths().to_numpy()))
    elements = sets.flatten().to_numpy()
    sizes, labels, links = np.diff(bounds), labels.copy(), []
    order = np.argsort(elements, kind="stable")
    ordered, owner = elements[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    for a in np.flatnonzero(ask):
        own = elements[bounds[a] : bounds[a + 1]]
        low, high = np.searchsorted(ordered, own, "left"), np.searchsorted(ordered, own, "right")
        count = high - low
        at = np.arange(count.sum()) + np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count)
        common = np.bincount(owner[at], minlength=len(sizes))
        near = np.flatnonzero((common >= threshold * (sizes + sizes[a] - common)) & answer & (labels != labels[a]))
        for b in near:
            if labels[b] != labels[a]:
                links.append((int(a), int(b)))
                labels[labels == labels[b]] = labels[a]
    return links


def _compare_blocks(threshold: float):
    """Over rows sorted by (band, low, high): compare the asking rows of each such block with its other rows."""

    def compare(group: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels = group.column("id").to_numpy(), group.column("label").to_numpy()
        ask = group.column("ask").to_numpy(zero_copy_only=False)
        links = joining_links(group.column("shingles"), labels, ask, ~ask, threshold)
        return pa.RecordBatch.from_pydict({"a": ids[[x for x, _ in links]], "b": ids[[y for _, y in links]]}) if links else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            keys = np.stack([rows.column(c).to_numpy() for c in ("band", "low", "high")])
            cuts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield from filter(None, [compare(rows.slice(a, b - a))])
            rest = rows.slice(cuts[-1])
        if rest is not None and len(rest):
            yield from filter(None, [compare(rest)])

    return run


def _labelled(rows: DataFrame, labels: DataFrame, column: str, name: str) -> DataFrame:
    """rows with the class of the document in the given column; a document without links is its own class."""
    found = labels.select(F.col("id").alias(column), F.col("label").alias(name))
    return rows.join(found, column, "left").withColumn(name, F.coalesce(name, column))


def _link_groups(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(id, label) of all documents with links, from candidate groups members(band, id)."""
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    reach = members.join(sizes, "band").groupBy("id").agg(F.sum("size").alias("reach"))
    hubs = materialize(members.join(reach, "id").groupBy("band").agg(F.max(F.struct("reach", "id"))["id"].alias("hub"), F.count(F.lit(1)).alias("size")), "hubs")
    pairs = members.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")).where("a <> b").distinct()
    both = pairs.join(sets.toDF("b", "shingles_b"), "b").join(sets.toDF("a", "shingles_a"), "a")
    links = materialize(both.mapInArrow(_similar(threshold), "a long, b long"), "links")
    labels = connected_components(links)

    # Members outside their hub's class ask all members of the group, so the rows
    # compared grow with the few that are left over and not with the group's square.
    main = _labelled(hubs, labels, "hub", "main").select("band", "main", "size")
    placed = _labelled(members, labels, "id", "label").join(main, "band").withColumn("apart", F.col("label") != F.col("main"))
    split = placed.where("apart").groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("lows"))
    blocks = placed.join(split, "band").withColumn("highs", F.ceil(F.col("size") / BLOCK).cast("int"))
    groups = materialize(blocks.select("band", "id", "label", "apart", "lows", "highs"), "leftover_groups")
    own_low, own_high = F.pmod(F.hash("id"), "lows").alias("low"), F.pmod(F.hash("id"), "highs").alias("high")
    every_low, every_high = F.explode(F.sequence(F.lit(0), F.col("lows") - 1)).alias("low"), F.explode(F.sequence(F.lit(0), F.col("highs") - 1)).alias("high")
    asking = groups.where("apart").select("band", own_low, every_high, "id", "label", F.lit(True).alias("ask"))
    asked = groups.select("band", every_low, own_high, "id", "label", F.lit(False).alias("ask"))
    rows = asking.union(asked).join(sets, "id").repartition("band", "low", "high")
    more = rows.sortWithinPartitions("band", "low", "high").mapInArrow(_compare_blocks(threshold), "a long, b long")
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of docs: its integer id and class_id, the smallest id of its class.

    A class is a connected group of documents linked by a similarity of at
    least the given value. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(texts.mapInArrow(_sketch, "id long, words long, bands array<long>"), "sketches")
    distinct = sketches.where("words is not null").groupBy("words").agg(F.min("id").alias("id"))
    banded = sketches.join(distinct.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    members = materialize(banded.join(shared, "band"), "candidate_groups")
    wanted = members.select("id").distinct().hint("shuffle_hash")
    sets = materialize(texts.join(wanted, "id").select("id", "text").mapInArrow(_shingle_sets, "id long, shingles array<int>"), "shingle_sets")
    labels = _link_groups(members, sets, similarity)

    classes = distinct.join(labels, "id", "left").select("words", F.coalesce("label", "id").alias("class_id"))
    return join_spread(sketches.select("id", "words"), classes, ["words"], ["id"], "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))
