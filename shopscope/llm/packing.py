"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt evenly over shards, and each shard is packed in one task.
Within a shard, pieces go from longest to shortest into the open sequence with
the least room that still fits. If none fits, a new sequence is opened. In the
end each sequence shrinks to the shortest permitted length that holds its
contents. No token is dropped: a document longer than the longest sequence is
cut into full pieces and a rest.

The length at which sequences open depends on which pieces are there to fill
them: pieces of 600 tokens leave less padding three to a sequence of 2,048 than
one to a sequence of 1,024. Each shard is therefore packed with several choices
of opening lengths, and the cheapest result is kept.

The cost of a sequence is its length plus a part that grows with the square of
the length, as attention does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import corpus_table

CAPACITIES = (512, 1024, 2048, 4096)
# Length at which the quadratic part of the cost equals the linear part.
QUADRATIC_AT = 16384
SHARD_DOCS = 50_000


def word_count(text: Column) -> Column:
    """Words between white space, as the token count where no tokenizer's count is given; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def sequence_cost(length):
    return length * (1.0 + length / QUADRATIC_AT)


def _best_fit(sizes: np.ndarray, opening: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack with given opening lengths, by the shortest permitted length that holds the first piece."""
    capacities = np.array(sorted(opening), np.int64)
    order = np.argsort(-sizes, kind="stable")
    lengths = np.array([opening[int(c)] for c in capacities], np.int64)[np.searchsorted(capacities, sizes[order])]
    chosen_of, offset_of = [], []
    used: list[int] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with room r is open
    for size, length in zip(sizes[order].tolist(), lengths.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bins = open_by_room[room]
            chosen = bins.pop()
            if not bins:
                rooms ^= 1 << room
        else:
            room = length
            chosen = len(used)
            used.append(0)
        chosen_of.append(chosen)
        offset_of.append(used[chosen])
        used[chosen] += size
        if room > size:
            open_by_room.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    sequence[order], offset[order] = chosen_of, offset_of
    return sequence, offset, capacities[np.searchsorted(capacities, np.array(used, np.int64))]


def pack_pieces(sizes: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence of every piece, its offset there, and the final length of every sequence.

    Sizes are positive and at most the largest capacity. All sequences first
    open at one length, or longer where a piece needs it; from the cheapest
    such packing, the opening length is then improved for one size of first
    piece after the other, from long to short.
    """
    capacities = sorted(capacities)

    def packed(opening: dict[int, int]):
        result = _best_fit(sizes, opening)
        return float(sequence_cost(result[2]).sum()), opening, result

    best = min((packed({c: max(c, least) for c in capacities}) for least in capacities), key=lambda x: x[0])
    for held in reversed(capacities):
        others = [packed({**best[1], held: c}) for c in capacities if c >= held and c != best[1][held]]
        best = min([best, *others], key=lambda x: x[0])
    return best[2]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", tokens: Column | None = None, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """One row per sequence: sequence_id, capacity, n_tokens, and its pieces in order.

    A piece has the integer id of its document, the first token it takes from
    it, its number of tokens and its offset in the sequence. `tokens` counts a
    document's tokens; words are counted by default. Documents without tokens
    are in no sequence, and an empty table gives no sequences.
    """
    counts = docs.select(F.col(id_col).cast("long").alias("id"), (word_count(F.col("text")) if tokens is None else tokens).cast("long").alias("n"))
    counts = counts.where("n > 0")
    shards = max(1, -(-docs.count() // SHARD_DOCS))
    longest = max(capacities)

    def pack_shard(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("id").to_numpy(), kind="stable")
        ids, n = table.column("id").to_numpy()[order], table.column("n").to_numpy()[order]
        pieces = -(-n // longest)
        doc = np.repeat(np.arange(len(n)), pieces)
        first = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
        size = np.minimum(n[doc] - first, longest)
        sequence, offset, final = pack_pieces(size, capacities)
        order = np.lexsort((offset, sequence))
        bounds = np.searchsorted(sequence[order], np.arange(len(final) + 1)).astype(np.int32)
        struct = pa.StructArray.from_arrays(
            [pa.array(x[order].astype(np.int64)) for x in (ids[doc], first, size, offset)], names=["doc_id", "first_token", "n_tokens", "offset"]
        )
        shard = table.column("shard")[0].as_py()
        return pa.table(
            {
                "sequence_id": np.arange(len(final)) * shards + shard,
                "capacity": final,
                "n_tokens": np.bincount(sequence, size, len(final)).astype(np.int64),
                "pieces": pa.ListArray.from_arrays(pa.array(bounds), struct),
            }
        )

    schema = "sequence_id long, capacity long, n_tokens long, pieces array<struct<doc_id:long,first_token:long,n_tokens:long,offset:long>>"
    # With a given number of partitions, Spark doesn't merge the shards, which are few bytes but much work, into one task.
    dealt = counts.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).repartition(shards, "shard")
    return dealt.groupBy("shard").applyInArrow(pack_shard, schema)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4,096 words."""
    return pack_documents(corpus_table(spark, data_dir, "documents"))
