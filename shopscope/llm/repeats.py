"""Passages that repeat anywhere in a corpus, found through difference-cover anchors.

A passage is a window of 35 consecutive words. Hashing every window would move
one entry per word of the corpus. Instead, each document hashes shorter anchors
at those word positions whose remainder modulo a period lies in a difference
cover. By its construction, any two positions become cover positions under one
common shift smaller than the period, so two equal windows always share an
aligned anchor. Only around anchors that occur more than once are the whole
windows hashed and compared. The result is exact up to collisions of 64-bit
hashes.

Words are runs of characters other than space and the ASCII controls from tab
to carriage return. A null text has no words. Windows are judged on the input,
not on what is left of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.packed import bucket_count, lists_of, pack, repeated, unpack
from shopscope.llm.tables import corpus_table
from shopscope.llm.words import slices, window_hashes, word_hashes
from shopscope.operators.materialize import materialize

WINDOW_WORDS = 35

# Difference covers: the differences of their members give every remainder of the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors at least a third of the window long."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= window / 3)
    return period, COVERS[period]


def _by_key(keys: np.ndarray, buckets: int, ids: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
    """The entries packed by key, so that equal keys of all tasks meet in one bucket.

    Of a key that occurs more than once here, a single entry goes to the key's
    bucket. The others are already known to be repeated, and are spread by
    document, so a very common passage doesn't gather in one task.
    """
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    known = count[which] > 1
    spread = known & (first[which] != np.arange(len(keys)))
    bucket = np.where(spread, ids.astype(np.uint64), keys >> np.uint64(33)) % np.uint64(buckets)
    return pack(bucket, key=keys.view(np.int64), id=ids, position=positions.astype(np.int32), known=known)


def _shared(buckets: int):
    """Grouped function: the entries whose key occurs more than once, packed by document."""

    def find(table: pa.Table) -> pa.Table:
        found = repeated(unpack(table, "key")) | unpack(table, "known")
        ids, positions = unpack(table, "id")[found], unpack(table, "position")[found]
        return pa.Table.from_batches([pack(ids.astype(np.uint64) % np.uint64(buckets), id=ids, position=positions)])

    return find


_KEYED = "bucket int, key array<long>, id array<long>, position array<int>, known array<boolean>"
_PACKED = "bucket int, id array<long>, position array<int>"


def _anchor_positions(docs: DataFrame, window: int) -> DataFrame:
    """(id, position array): word positions of each document's anchors that occur more than once."""
    buckets = bucket_count(docs.sparkSession)
    period, cover = cover_for(window)
    length = window - period + 1
    in_cover = np.isin(np.arange(period), cover)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, positions = [], [], []
            for part in slices(batch, "text"):
                words, first = word_hashes(part.column("text"))
                sizes = np.diff(first)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                at = np.arange(len(words)) - first[doc]
                use = in_cover[at % period] & (at + length <= sizes[doc]) & (sizes[doc] >= window)
                starts = np.flatnonzero(use)
                keys.append(window_hashes(words, starts, length))
                ids.append(part.column("id").to_numpy(zero_copy_only=False)[doc[starts]])
                positions.append(at[starts])
            if keys:
                yield _by_key(np.concatenate(keys), buckets, np.concatenate(ids), np.concatenate(positions))

    def per_document(table: pa.Table) -> pa.Table:
        ids, positions = unpack(table, "id"), unpack(table, "position")
        order = np.argsort(ids, kind="stable")
        present, first = np.unique(ids[order], return_index=True)
        return pa.table({"id": present, "position": lists_of(positions[order], np.append(first, len(ids)))})

    packed = docs.mapInArrow(anchors, _KEYED).groupBy("bucket").applyInArrow(_shared(buckets), _PACKED)
    return packed.groupBy("bucket").applyInArrow(per_document, "id long, position array<int>")


def _repeated_ranges(docs: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """(id, first array, last array): merged word ranges, end exclusive, covered by repeated windows."""
    buckets = bucket_count(docs.sparkSession)
    period, _ = cover_for(window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, positions = [], [], []
            for part in slices(batch, "text"):
                words, first = word_hashes(part.column("text"))
                sizes = np.diff(first)
                shared = part.column("position")
                doc = np.repeat(np.arange(len(sizes)), shared.value_lengths().to_numpy(zero_copy_only=False))
                at = shared.flatten().to_numpy(zero_copy_only=False)
                # Windows that hold the anchor start at most a period before it.
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                low, high = np.maximum(at - period + 1, 0), np.minimum(at, sizes[doc] - window)
                np.add.at(edge, first[doc] + low, 1)
                np.add.at(edge, first[doc] + np.maximum(high + 1, low), -1)
                starts = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
                doc = np.repeat(np.arange(len(sizes)), sizes)[starts]
                keys.append(window_hashes(words, starts, window))
                ids.append(part.column("id").to_numpy(zero_copy_only=False)[doc])
                positions.append(starts - first[doc])
            if keys:
                yield _by_key(np.concatenate(keys), buckets, np.concatenate(ids), np.concatenate(positions))

    def merge(table: pa.Table) -> pa.Table:
        ids, starts = unpack(table, "id"), unpack(table, "position")
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        opens = np.ones(len(ids), dtype=bool)
        opens[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + window)
        begin = np.flatnonzero(opens)
        last = starts[np.append(begin[1:], len(ids)) - 1] + window if len(ids) else starts
        present, first = np.unique(ids[begin], return_index=True)
        bounds = np.append(first, len(begin))
        return pa.table({"id": present, "first": lists_of(starts[begin], bounds), "last": lists_of(last.astype(np.int32), bounds)})

    found = (
        docs.join(anchors.hint("shuffle_hash"), "id")
        .select("id", "text", "position")
        .mapInArrow(windows, _KEYED)
        .groupBy("bucket")
        .applyInArrow(_shared(buckets), _PACKED)
    )
    return found.groupBy("bucket").applyInArrow(merge, "id long, first array<int>, last array<int>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed = [], [], []
        for text, first, last in zip(batch.column("text"), batch.column("first"), batch.column("last")):
            words = (text.as_py() or "").encode().split()
            sizes.append(len(words))
            if first.is_valid:
                left, at = [], 0
                for a, b in zip(first.as_py(), last.as_py()):
                    left += words[at:a]
                    at = b
                words = left + words[at:]
            kept.append(b" ".join(words))
            removed.append(sizes[-1] - len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            names=["id", "kept", "n_words", "n_removed"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of docs: its integer id, the kept text, n_words and n_removed.

    Every word covered by a window that also starts elsewhere, in the same or
    another document, is removed. Kept words are joined by one space. Documents
    shorter than a window stay whole; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    anchors = materialize(_anchor_positions(texts, window), "shared_anchors")
    ranges = materialize(_repeated_ranges(texts, anchors, window), "repeated_ranges")
    cut = texts.join(ranges.hint("shuffle_hash"), "id", "left").select("id", "text", "first", "last")
    rows = cut.mapInArrow(_cut, "id long, kept string, n_words long, n_removed long")
    return rows.select(F.col("id").alias(id_col), F.col("kept").alias("kept_text"), "n_words", "n_removed")


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of words, how many belong to repeated passages, and a digest of the rest."""
    kept = remove_repeats(corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
