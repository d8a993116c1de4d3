"""Token ids in Arrow files of equal-length sequences.

Documents are encoded, ended with an end id and laid one after another in the
order of their ids. Each task writes two Arrow files for its range of
documents: ``*.sequences.arrow`` holds the ids as fixed-size lists with a mask
of the filled places, and ``*.documents.arrow`` tells where each document
begins. All lists have one length, so sequence number i of a file lies at a
fixed place and a reader maps the file into memory and takes it without a copy.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from podium.llm.vocabularies import vocabulary
from podium.llm.words import chunks, take_runs
from podium.session import materialize, new_output_dir

SEQUENCE_LENGTH = 2048
#: Sequences in a record batch.
BATCH_SEQUENCES = 256
#: A task remembers the ids of at most about this many words.
CACHED_WORDS = 1_500_000
#: Marks that often stand right behind a word.
_MARKS = (b",", b".", b";", b":", b"!", b"?")
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class WordEncoder:
    """Encodes whole texts with a tokenizer that drops white space.

    As no token reaches over white space, a text's ids are those of its words
    in a row. Each distinct word goes through the tokenizer once.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        # Words of a-z alone need no normalizing and no search for places to split.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        probe = ["the quick brown fox jumps over the lazy dog"]
        if self._encode(probe) != self._encode(probe, self.letters):
            self.letters = self.tokenizer
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.begins = self.lengths = np.zeros(0, np.int64)

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[list[int]]:
        return [e.ids for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.begins), len(self.begins) + len(words))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self, words: set[bytes]) -> None:
        # A mark behind letters is a token of its own, so it needs no new call.
        marked = [w for w in words if w[-1:] in _MARKS and w[:-1].decode("utf-8", "replace").isalpha()]
        parts = [part for w in marked for part in (w[:-1], w[-1:])]
        self._tokenize(list((words.difference(marked) | set(parts)).difference(self.known)))
        if marked:
            numbers = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
            ids, ends = take_runs(self.ids, self.begins, self.lengths, numbers)
            self._remember(marked, ids, np.diff(ends[::2]))

    def _tokenize(self, words: list[bytes]) -> None:
        text = [w.decode("utf-8", "replace") for w in words]
        # Words of letters alone have one last token each, so they can share a call.
        simple = [i for i, w in enumerate(words) if w.isalpha() and w.islower()]  # bytes: a-z only
        accented = [i for i, t in enumerate(text) if t.isalpha() and not (t.isascii() and t.islower())]
        plain, other = simple + accented, [i for i, t in enumerate(text) if not t.isalpha()]
        joined = [[" ".join([text[i] for i in part[a:a + 1000]]) for a in range(0, len(part), 1000)] for part in (simple, accented)]
        ids = np.fromiter(chain.from_iterable(self._encode(joined[0], self.letters) + self._encode(joined[1])), np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(plain):  # a letter may become several when lower-cased
            other, plain = [*plain, *other], []
            ids, ends = ids[:0], ends[:0]
        rest = self._encode([text[i] for i in other])
        lengths = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, rest), np.int64, len(rest))])
        self._remember([words[i] for i in plain + other], np.concatenate([ids, np.fromiter(chain.from_iterable(rest), np.int32)]), lengths)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where those of each text end."""
        # Special tokens are case-sensitive; elsewhere the tokenizer folds case.
        split = [(t if b"<|" in t else t.lower()).replace(b"\n", b" ").split(b" ") for t in texts]
        words = list(chain.from_iterable(split))
        if len(self.known) > CACHED_WORDS:
            self._forget()
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            fresh = [words[i] for i in missing.tolist()]
            self._learn(set(fresh))
            numbers[missing] = np.fromiter(map(self.known.__getitem__, fresh), np.int64, len(fresh))
        ids, ends = take_runs(self.ids, self.begins, self.lengths, numbers)
        return ids, ends[list(accumulate(map(len, split)))]


@lru_cache(1)
def word_encoder(spec: str) -> WordEncoder:
    """The encoder of this Python process; later tasks find the words that it knows."""
    # Each core has a task of its own, so more threads would only wait for each other.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(spec)


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """Where ``path`` lies: any file system that Arrow can reach, or a plain path."""
    return pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)


class SequenceWriter:
    """Writes a stream of ids as batches of equal-length sequences."""

    def __init__(self, sink, length: int, most: int):
        """``most`` is the greatest id; ids take two bytes where it allows that."""
        self.length, self.room = length, length * BATCH_SEQUENCES
        self.kind = np.uint16 if most < 2**16 else np.uint32
        self.schema = pa.schema([("token_ids", pa.list_(pa.from_numpy_dtype(self.kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n = 0

    def write(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n += len(ids)
        if self.n >= self.room:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // self.room * self.room
            for a in range(0, whole, self.room):
                self._batch(ids[a:a + self.room], self.room)
            self.waiting, self.n = [ids[whole:]], len(ids) - whole

    def _batch(self, ids: np.ndarray, filled: int) -> None:
        mask = np.arange(len(ids)) < filled
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids.astype(self.kind), mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self.schema))

    def close(self) -> None:
        if self.n:
            ids = np.concatenate(self.waiting)
            self._batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                    length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``docs`` and write them below ``folder``, which every executor
    must reach. Returns one row for each pair of files: ``part`` (the order of
    the files), ``file`` (their common path), ``n_docs`` and ``n_tokens``.

    A null or empty text gives a document of the end id alone; rows with equal
    ids stand next to each other in the order of their texts, a null id comes
    first. A task that runs again writes new files, and only those of the run
    that Spark keeps are returned. An empty table gives no files.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = word_encoder(spec.value)
        part = TaskContext.get().partitionId()
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        n_docs = n_tokens = 0
        with system.open_output_stream(f"{base}/{name}.sequences.arrow") as sink, \
                system.open_output_stream(f"{base}/{name}.documents.arrow") as index_sink:
            writer, index = SequenceWriter(sink, length, max(end_id, len(encoder.ends_word) - 1)), pa.ipc.new_file(index_sink, DOCUMENTS)
            for batch in chain([first], batches):
                texts = [t or b"" for t in batch.column(1).to_pylist()]
                for begin, end in chunks(texts):
                    ids, ends = encoder.encode(texts[begin:end])
                    writer.write(np.insert(ids, ends, end_id))
                    counts = np.diff(ends, prepend=0) + 1
                    starts = n_tokens + np.cumsum(counts) - counts
                    n_docs, n_tokens = n_docs + len(counts), n_tokens + int(counts.sum())
                    rows = [batch.column(0).slice(begin, end - begin), pa.array(starts), pa.array(counts)]
                    index.write_batch(pa.RecordBatch.from_arrays(rows, schema=DOCUMENTS))
            writer.close()
            index.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{folder}/{name}"], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(rows.mapInArrow(run, "part long, file string, n_docs long, n_tokens long"))


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    system, path = _file_system(path)
    local = isinstance(system, pafs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))


def read_sequence(file: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids (a view of the mapped file) and mask of one sequence, without reading the others."""
    reader = _open(f"{file}.sequences.arrow")
    batch = reader.get_batch(number // BATCH_SEQUENCES)
    ids, mask = (batch.column(c)[number % BATCH_SEQUENCES].values for c in ("token_ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_documents(files: DataFrame) -> DataFrame:
    """Read written files back: ``doc_id``, ``start`` (the ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of each document."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # a row for each file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            sequences, index = _open(f"{row['file']}.sequences.arrow"), _open(f"{row['file']}.documents.arrow")
            ids, at, number = np.zeros(0, np.uint16), 0, 0  # ids from place `at` on
            for batch in map(index.get_batch, range(index.num_record_batches)):
                starts, counts = batch.column("start").to_numpy(), batch.column("n_tokens").to_numpy()
                sums = []
                for start, count in zip(starts.tolist(), counts.tolist()):
                    crc = 0
                    while count:
                        if start >= at + len(ids):
                            at += len(ids)
                            ids = sequences.get_batch(number).column("token_ids").flatten().to_numpy()
                            number += 1
                        piece = ids[start - at:start - at + count]
                        crc = zlib.crc32(piece.astype("<u4"), crc)
                        start, count = start + len(piece), count - len(piece)
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(starts + row["before"]), batch.column("n_tokens"),
                                                  pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "before").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all ``documents`` as sequences and report each as read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = vocabulary(tokenizer, "word_bpe_49k.json")
    return read_documents(write_sequences(docs, path, new_output_dir(spark, "sequences"), end_id))
