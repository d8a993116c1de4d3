"""Documents packed into training sequences of one length, with few gaps.

A document is encoded, ended with an end id and, only if it is longer than a
sequence, cut into pieces. Each piece goes where it leaves the sum of squares
smallest: for every possible gap, the number of open sequences with that gap is
squared and summed up. This keeps gaps of all sizes at hand, so that later
pieces fill sequences to the last place.

Pieces are dealt evenly to groups of a bounded size, which are packed in
parallel. A group leaves a few sequences partly filled at its end, whatever its
size; to keep these few, its shortest pieces are placed last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.sequence_files import SEQUENCE_LENGTH, word_encoder
from podium.llm.vocabularies import vocabulary
from podium.llm.words import chunks
from podium.session import materialize

#: Pieces that are packed together, at least; twice as many at most.
GROUP_PIECES = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_NONE = -(1 << 30)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                  length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece`` (from 0), ``start``
    (its document's ids before it), ``length``, ``ids_crc32`` and, if asked
    for, ``token_ids``.

    A null or empty text is a piece with the end id alone. Rows with a null or
    a repeated id are documents of their own. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec.value)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for begin, end in chunks(texts):
                ids, ends = encoder.encode(texts[begin:end])
                ids = np.insert(ids, ends, end_id).astype("<u4")
                sizes = np.diff(ends, prepend=0) + 1
                n = -(-sizes // length)
                owner = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
                lengths = np.minimum(sizes[owner] - piece * length, length)
                cuts = np.concatenate([[0], np.cumsum(lengths)])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                columns = [batch.column(0).slice(begin, end - begin).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(piece * length),
                           pa.array(lengths), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = PIECES + (", token_ids array<int>" if with_ids else "")
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)


def place_pieces(lengths: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Put pieces in sequences, in the order given: the number of each piece's
    sequence, and how many there are.

    Moving a sequence from gap g to gap k changes the sum of squares by twice
    the difference of their counts, so only counts are compared. Of equally
    good places, the one with the smallest gap left is taken.
    """
    twice = np.zeros(length + 1, np.int32)  # twice the open sequences with each gap
    usable = np.full(length + 1, _NONE, np.int32)  # the same where there are any
    usable[length] = 0  # a new sequence
    waiting: list[list[int]] = [[] for _ in range(length + 1)]
    out, n = np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        change = twice[:length + 1 - size] - usable[size:]
        change[0] -= 1  # a full sequence counts no more
        change[-1] -= 1  # nor did a new one before
        left = int(change.argmin())
        gap = left + size
        if gap == length:
            sequence, n = n, n + 1
        else:
            sequence = waiting[gap].pop()
            twice[gap] -= 2
            usable[gap] = twice[gap] or _NONE
        if left:
            waiting[left].append(sequence)
            twice[left] += 2
            usable[left] = twice[left]
        out[i] = sequence
    return out, n


def pack_lengths(lengths: np.ndarray, length: int) -> np.ndarray:
    """The number of each piece's sequence.

    Some of the shortest pieces are held back and placed last, longest first,
    to fill the gaps that the others leave: first as many as would fill the
    gaps of packing in the given order, then twice as many as long as this
    saves sequences. At last the pieces of sequences with gaps are placed anew,
    longest first, as long as that saves some.
    """
    total, rising = int(lengths.sum()), np.argsort(lengths, kind="stable")
    filled = np.cumsum(lengths[rising])
    best, fewest = place_pieces(lengths, length)
    held = 2 * (fewest * length - total)
    while fewest * length - total >= length:
        late = filled <= held
        order = np.concatenate([np.sort(rising[~late]), rising[late][::-1]])
        placed, n = place_pieces(lengths[order], length)
        if n > fewest:
            break
        if n < fewest:
            best, fewest = np.empty_like(placed), n
            best[order] = placed
        if late.all():
            break
        held *= 2
    while fewest * length - total >= length:
        partly = np.bincount(best, weights=lengths) < length
        again = np.flatnonzero(partly[best])
        again = again[np.argsort(-lengths[again], kind="stable")]
        placed, n = place_pieces(lengths[again], length)
        if n >= partly.sum():
            break
        best = (np.cumsum(~partly) - 1)[best]
        fewest = int((~partly).sum()) + n
        best[again] = fewest - n + placed
    return best


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of each piece in its
    sequence, to ``pieces`` (rows with a ``length`` from 1 to ``length``).

    Columns of these two names are replaced. An empty table gives no rows.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Written once: the numbers of rows must not change when a task runs again.
    pieces = materialize(pieces.select(kept))
    number, full = F.monotonically_increasing_id(), F.col("length") == length
    whole = pieces.filter(full).withColumn("sequence_id", -1 - number).withColumn("offset", F.lit(0).cast("long"))
    groups = max(1, pieces.filter(~full).count() // group_pieces)
    dealt = pieces.filter(~full).withColumn("sequence_id", number % groups).withColumn("offset", number)

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("offset")  # as they were dealt, whatever order they arrived in
        sizes = group["length"].to_numpy()
        sequence = pack_lengths(sizes, length)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        begins = np.flatnonzero(np.diff(sequence[order], prepend=-1))
        offset = np.empty_like(before)
        offset[order] = before - np.repeat(before[begins], np.diff(begins, append=len(order)))
        ids = (group["sequence_id"].to_numpy() << 32) + sequence
        return pa.table([*group.columns[:len(kept)], pa.array(ids), pa.array(offset)], names=group.column_names)

    return whole.unionByName(dealt.groupBy("sequence_id").applyInArrow(pack, dealt.schema))


def join_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``token_ids`` of each packed sequence, from pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))  # no longer than a sequence
    return packed.groupBy("sequence_id").agg(F.flatten(parts["token_ids"]).alias("token_ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_pieces(cut_documents(docs, vocabulary(tokenizer, "word_bpe_49k.json"), end_id))
