"""Toxicity of whole documents, by a recurrent network over overlapping windows.

Every word enters the network through word and character inputs: how much more
often the word, its beginnings and its endings occur in toxic than in clean
training documents. Beginnings and endings carry the signal over to inflected
words never seen before. A bidirectional gated recurrent network reads windows
of 32 words, attention pools its states, and the highest window score is the
document's. Windows overlap by a quarter and cover every word.

The network is trained on a bounded sample of labelled documents, so training
takes the same time at every corpus size. The label belongs to a document, not
to a window; training therefore learns from each document's highest-scoring
windows. The word statistics used for a training document come from other
documents only.

A text without words, or null, scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm import gru
from shopscope.llm.tables import corpus_table
from shopscope.llm.words import byte_hasher, slices, text_bytes, word_bounds

TRAINING_DOCS = 4000
WINDOW_WORDS = 32
STRIDE = 24
HIDDEN = 8
EPOCHS = 8
BATCH = 128
STEPS = 60
BEGINNINGS = (3, 4, 5, 6)
ENDINGS = (4,)
TABLE_BITS = 18
SMOOTHING = 10.0
FOLDS = 4

# All ASCII bytes but letters and digits separate words; bytes above belong to letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_inputs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of every word's inputs (words, channels), and the index of each text's first word."""
    parts = [_slice_inputs(part.column("text")) for part in slices(batch, "text")]
    sizes = np.concatenate([np.zeros(1, np.int64), *[np.diff(first) for _, first in parts]])
    return np.concatenate([np.zeros((0, 1 + len(BEGINNINGS) + len(ENDINGS)), np.int32), *[slots for slots, _ in parts]]), np.cumsum(sizes)


def _slice_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, bounds = text_bytes(texts)
    starts, ends, first = word_bounds(raw, bounds, SEPARATORS)
    hasher = byte_hasher(_LOWER[raw])
    pieces = [(starts, ends)]
    pieces += [(starts, np.minimum(starts + n, ends)) for n in BEGINNINGS]
    pieces += [(np.maximum(ends - n, starts), ends) for n in ENDINGS]
    return np.stack([(hasher(a, b) >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for a, b in pieces], axis=1), first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and end of every window; every text with words has at least one."""
    sizes = np.diff(first)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW_WORDS) // STRIDE)), 0)
    doc = np.repeat(np.arange(len(sizes)), count)
    start = first[doc] + STRIDE * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
    return doc, start, np.minimum(start + WINDOW_WORDS, first[doc + 1])


def _gather(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = start[None, :] + np.arange(WINDOW_WORDS)[:, None]
    mask = at < end
    return values[np.where(mask, at, 0)] * mask[..., None], mask.astype(np.float32)


def _window_logits(values: np.ndarray, start: np.ndarray, end: np.ndarray, weights: dict, chunk: int = 4096) -> np.ndarray:
    parts = [gru.logits(*_gather(values, start[i : i + chunk], end[i : i + chunk]), weights) for i in range(0, len(start), chunk)]
    return np.concatenate([np.zeros(0, np.float32), *parts])


def _log_odds(slots: np.ndarray, doc: np.ndarray, toxic: np.ndarray, use: np.ndarray) -> np.ndarray:
    """(channels, slots): log ratio of the shares of toxic and clean documents that hold an input."""
    positive, negative = max(1, int(toxic[use].sum())), max(1, int((~toxic[use]).sum()))
    prior = SMOOTHING / max(1, int(use.sum()))
    tables = []
    chosen = use[doc]
    for channel in slots.T:
        pairs = np.unique(doc[chosen].astype(np.int64) << TABLE_BITS | channel[chosen])
        held, slot = pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)
        hits = np.bincount(slot[toxic[held]], minlength=1 << TABLE_BITS) / positive
        misses = np.bincount(slot[~toxic[held]], minlength=1 << TABLE_BITS) / negative
        tables.append(np.log((hits + prior) / (misses + prior)))
    return np.stack(tables).astype(np.float32)


def _values(slots: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return np.stack([table[slot] for table, slot in zip(tables, slots.T)], axis=1)


def train(sample: pa.RecordBatch, epochs: int = EPOCHS) -> tuple[np.ndarray, dict]:
    """Input tables and network weights from a sample with columns text and toxic."""
    toxic = sample.column("toxic").to_numpy() == 1
    slots, first = word_inputs(sample)
    doc_of_word = np.repeat(np.arange(len(toxic)), np.diff(first))
    fold = np.arange(len(toxic)) % FOLDS
    values = np.zeros(slots.shape, np.float32)
    for f in range(FOLDS):
        own = fold[doc_of_word] == f
        values[own] = _values(slots[own], _log_odds(slots, doc_of_word, toxic, fold != f))
    doc, start, end = windows(first)
    weights = gru.new_weights(slots.shape[1], HIDDEN)
    optimiser, draw = gru.Adam(weights), np.random.default_rng(0)
    # At first, a window counts by its single most telling word.
    strongest = np.maximum.reduceat(np.append(values.sum(axis=1), -np.inf), np.stack([start, end], 1).ravel())[::2] if len(start) else start
    for epoch in range(epochs):
        optimiser.rate = 0.01 * (1 - epoch / epochs)
        score = strongest if epoch == 0 else _window_logits(values, start, end, weights)
        order = np.lexsort((-score, doc))
        top = order[np.unique(doc[order], return_index=True)[1]]
        # Clean documents also teach by a random window each.
        clean = np.flatnonzero(~toxic[doc])
        chosen = draw.permutation(np.concatenate([top, draw.choice(clean, min(len(clean), len(top) // 4), replace=False)]))
        # Small samples are read several times per turn, so that the network gets enough steps.
        chosen = np.tile(chosen, max(1, STEPS * BATCH // max(1, len(chosen))))
        for i in range(0, len(chosen), BATCH):
            part = chosen[i : i + BATCH]
            x, mask = _gather(values, start[part], end[part])
            optimiser.step(gru.gradients(x, mask, toxic[doc[part]].astype(np.float32), weights))
    return _log_odds(slots, doc_of_word, toxic, np.ones(len(toxic), bool)), weights


def score_texts(batch: pa.RecordBatch, model: tuple[np.ndarray, dict]) -> np.ndarray:
    """Score from 0 to 1 of every text in the batch's column text."""
    tables, weights = model
    scores = []
    for part in slices(batch, "text"):
        slots, first = word_inputs(part)
        doc, start, end = windows(first)
        scores.append(np.zeros(len(part)))
        np.maximum.at(scores[-1], doc, gru.sigmoid(_window_logits(_values(slots, tables), start, end, weights).astype(np.float64)))
    return np.concatenate([np.zeros(0), *scores])


def fit(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, dict]:
    """Train on at most training_docs of the labelled documents, chosen by a hash of their id.

    Without any labelled document, every text scores near one half.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id").toArrow()
    columns = sample.sort_by("doc_id").combine_chunks().select(["text", "toxic"])
    return train(pa.RecordBatch.from_arrays([c.combine_chunks() for c in columns.columns], names=["text", "toxic"]))


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, dict]) -> DataFrame:
    """doc_id and score of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score_texts(batch, shared.value))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, dict], threshold: float = 0.5) -> DataFrame:
    """The rows of docs, with all their columns, whose score is below the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch, shared.value) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one document in five, chosen by its id, is held out from training."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, corpus_table(spark, data_dir, "labels").where(~held_out))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
