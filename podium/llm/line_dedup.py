"""Removal of lines that repeat earlier lines of the same or another document.

A run of lines repeats when the same lines stood one after another earlier in
the corpus (by document id, then by place). Comparing all runs would take a row
for every line; winnowing takes far fewer: of every window of lines only the
line with the smallest hash is a fingerprint. A repeated run of at least a
window's length must share a fingerprint with the earlier one, so only the
runs around fingerprints that occur twice are compared. Overlapping repeated
runs join into one of any length.

A long passage repeats wherever its lines break and whatever text its first and
last lines are joined to. It is found in the same way with words in place of
lines, and cut out of the lines that hold it. Neighbouring passages with the
same fingerprint are compared as one stretch first. Only where a fingerprint has
different stretches are their passages compared one by one. For that texts stay
where they are: a filter of fixed size tells which stretches to take apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import add_text_columns
from podium.llm.filters import filter_of, may_hold
from podium.llm.words import chunks, hash_words, mix, shingles
from podium.session import materialize

#: Shortest run of lines that is removed. Blank lines don't count.
RUN_LINES = 3
#: A single line of at least this many words or characters is removed by itself.
LONG_LINE_WORDS, LONG_LINE = 50, 300
#: Passages are made of this many parts of this many words. One of 51 words or
#: more is removed wherever it stands.
PARTS, PART_WORDS = 3, 17
PASSAGE_WORDS = PARTS * PART_WORDS


def _line_hashes(text: Column) -> Column:
    """Hash, place and length of every line that isn't blank; white space at
    the ends of a line doesn't matter."""
    # Only a line that may have enough words is searched for them.
    is_long = lambda x: (F.length(x) >= LONG_LINE) | (
        (F.length(x) >= 2 * LONG_LINE_WORDS - 1) & (F.regexp_count(x, F.lit(r"\S+")) >= LONG_LINE_WORDS))
    lines = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(F.btrim(x, F.lit(" \t\r")).alias("line"), i.alias("place")))
    return F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(
        F.xxhash64(x["line"]).alias("hash"), x["place"].alias("place"), is_long(x["line"]).alias("long")))


def _runs(lines: DataFrame, width: int) -> DataFrame:
    """The runs of ``width`` lines around fingerprints that occur twice, and
    all long lines: ``doc_id``, ``key`` (equal for equal lines) and ``places``."""
    n = F.size("lines")
    index = F.transform("lines", lambda x, i: F.struct(x["hash"].alias("hash"), i.alias("i")))
    numbered = lines.filter(n >= width).select("doc_id", "lines", index.alias("index"))
    minima = F.array_distinct(F.transform(F.sequence(F.lit(1), n - width + 1), lambda s: F.array_min(F.slice("index", s, width))))
    prints = numbered.select("doc_id", "lines", F.explode(minima).alias("print"))
    first = F.greatest(F.col("print.i") - width + 2, F.lit(1))
    prints = prints.select("doc_id", F.col("print.hash").alias("hash"), F.slice("lines", first, 2 * width - 1).alias("near"))
    shared = prints.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    around = F.transform(F.sequence(F.lit(1), F.size("near") - width + 1), lambda s: F.slice("near", s, width))
    runs = prints.join(shared, "hash").select("doc_id", F.explode(around).alias("run"))
    long = lines.select("doc_id", F.explode(F.filter("lines", lambda x: x["long"])).alias("line")).select("doc_id", F.array("line").alias("run"))
    hashes = F.transform("run", lambda x: x["hash"])
    return runs.unionByName(long).select(
        "doc_id", F.struct(F.size("run").alias("n"), F.xxhash64(hashes).alias("a"), F.hash(hashes).alias("b")).alias("key"),
        F.transform("run", lambda x: x["place"]).alias("places"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = RUN_LINES) -> DataFrame:
    """``doc_id`` and ``places``, the numbers of its lines that repeat earlier
    ones, for each document that has any."""
    lines = materialize(docs.select(F.col(doc_id).alias("doc_id"), _line_hashes(F.col(text)).alias("lines"))
                        .filter(F.col("doc_id").isNotNull() & (F.size("lines") > 0)))
    runs = materialize(_runs(lines, width))
    at = F.struct("doc_id", F.element_at("places", 1).alias("place"))
    first = runs.groupBy("key").agg(F.min(at).alias("first"), F.max(at).alias("last")).filter("first < last").select("key", "first")
    later = runs.join(first, "key").filter(at > F.col("first"))
    return later.select("doc_id", F.explode("places").alias("place")).groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def _passages(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A hash of the passage that begins at each word. Then for each stretch of
    passages with one fingerprint, the smallest hash of the parts that begin in
    them: its first passage, the fingerprint, and a hash of all its passages."""
    n = len(words) - PASSAGE_WORDS + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    parts = shingles(words, PART_WORDS)
    whole = np.zeros(n, np.uint64)
    for k in range(PARTS):
        whole = mix(whole + parts[k * PART_WORDS:k * PART_WORDS + n])
    least, width, window = parts, 1, PASSAGE_WORDS - PART_WORDS + 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[window - width:])
    begins = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return whole.view(np.int64), begins, least[begins].view(np.int64), mix(np.add.reduceat(whole, begins)).view(np.int64)


def _among(whole: np.ndarray, begins: np.ndarray, stretches: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each passage lies in a stretch whose hash is among ``hashes``."""
    return np.repeat(np.isin(stretches, hashes), np.diff(begins, append=len(whole)))


def _passages_of(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, ...]]:
    texts = [t or b"" for t in texts]
    for begin, end in chunks(texts):
        words = hash_words(texts[begin:end], lower=False)
        yield from (_passages(words.hashes[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:]))


def _with_first(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``hash``) whose hash is in several documents, with the ``first`` of them."""
    ids = rows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return rows.join(ids.filter("first < last").drop("last"), "hash")


def _may_repeat(n: int, begins: np.ndarray, prints: np.ndarray) -> bool:
    """Whether one of ``n`` passages may stand twice in a text: a fingerprint
    then comes back, or the place that has it serves more passages than it can."""
    return len(np.unique(prints)) < len(prints) or bool((np.diff(begins, append=n) > PASSAGE_WORDS - PART_WORDS + 1).any())


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``passages``, the hashes of its passages and stretches
    that stand in earlier documents, for each document that has any or may
    repeat itself."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")

    def describe(found: list[bytes | None]) -> list[list]:
        rows = [(prints, hashes, _may_repeat(len(whole), begins, prints)) for whole, begins, prints, hashes in _passages_of(found)]
        return list(zip(*rows)) or [[], [], []]

    described = materialize(add_text_columns(texts, "text", "print array<long>, hash array<long>, inner boolean", lambda: describe, ["doc_id"]))
    stretches = described.select("doc_id", F.explode(F.arrays_zip("print", "hash")).alias("at")).select("doc_id", "at.print", "at.hash")
    prints = stretches.groupBy("print").agg(*[f(c).alias(f"{n}_{c}") for c in ("doc_id", "hash") for n, f in (("low", F.min), ("high", F.max))])
    prints = prints.filter("low_doc_id < high_doc_id").select("print", (F.col("low_hash") < F.col("high_hash")).alias("differ"))
    shared = materialize(stretches.join(prints, "print").select("doc_id", "hash", "differ"))
    equal = _with_first(shared.select("doc_id", "hash")).filter("doc_id > first").select("doc_id", "hash")
    # The first document with a stretch stands for all others that have it.
    differing = shared.filter("differ").groupBy("hash").agg(F.xxhash64(F.min("doc_id")).alias("of"))
    keys = differing.select(F.explode(F.array("of", F.col("of").bitwiseXOR(F.col("hash")))).alias("key"))
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(keys))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column(2).to_numpy())))
            near = []
            for (whole, begins, _, own), of in zip(_passages_of(batch.column(1).to_pylist()), batch.column(2).to_numpy()):
                near.append(np.unique(whole[np.repeat(may_hold(wanted.value, own ^ of), np.diff(begins, append=len(whole)))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near, pa.list_(pa.int64()))], names=["doc_id", "near"])

    open_texts = texts.select("doc_id", F.col("text").cast("binary"), F.xxhash64("doc_id").alias("of"))
    schema = described.select("doc_id", F.col("hash").alias("near")).schema
    near = materialize(open_texts.mapInArrow(compare, schema))
    single = _with_first(near.select("doc_id", F.explode("near").alias("hash"))).filter("doc_id > first").select("doc_id", "hash")
    inner = described.filter("inner").select("doc_id", F.lit(None).cast("long").alias("hash"))
    return equal.unionByName(single).unionByName(inner).groupBy("doc_id").agg(F.collect_set("hash").alias("passages"))


def _cut(text: bytes, places: list[int], starts: np.ndarray, gone: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the lines at ``places`` and the words that are ``gone``, and the number of lines that lost text."""
    lines = text.split(b"\n")
    begins = np.cumsum([0] + [len(x) + 1 for x in lines])
    line = np.searchsorted(begins, starts, "right") - 1
    dropped = set(places)
    for i in np.unique(line[gone]).tolist():
        a, b = np.searchsorted(line, (i, i + 1))
        stay = np.flatnonzero(~gone[a:b]) + a
        if i in dropped or not len(stay):
            dropped.add(i)
            continue
        # What stays keeps its own spaces; a gap takes those on its right.
        runs = np.split(stay, np.flatnonzero(np.diff(stay) > 1) + 1)
        pieces = [text[starts[x[0]] if x[0] > a else begins[i]:starts[x[-1] + 1] if x[-1] + 1 < b else begins[i + 1] - 1] for x in runs]
        lines[i] = b"".join(pieces[:-1]) + (pieces[-1].rstrip() if gone[b - 1] else pieces[-1])
    return b"\n".join(x for i, x in enumerate(lines) if i not in dropped), len(dropped | set(line[gone].tolist()))


def _remove(texts: list[bytes | None], places: list[list[int] | None], passages: list[np.ndarray | None]) -> Iterator[tuple[bytes | None, int]]:
    """Each text without its lines at ``places``, its ``passages`` and those that repeat within it.
    A text whose ``passages`` are null stays as it is."""
    texts_to_search = [b"" if p is None or t is None else t for t, p in zip(texts, passages)]
    for begin, end in chunks(texts_to_search):
        words = hash_words(texts_to_search[begin:end], lower=False)
        for i, a, b, at in zip(range(begin, end), words.offsets[:-1], words.offsets[1:], words.text_starts):
            if texts[i] is None or passages[i] is None:
                yield texts[i], 0
                continue
            whole, begins, _, stretches = _passages(words.hashes[a:b])
            again = np.ones(len(whole), bool)
            again[np.unique(whole, return_index=True)[1]] = False
            if len(passages[i]):
                again |= np.isin(whole, passages[i]) | _among(whole, begins, stretches, passages[i])
            if not places[i] and not again.any():
                yield texts[i], 0
                continue
            edges = np.zeros(b - a + 1, np.int64)
            found = np.flatnonzero(again)
            edges[found] += 1
            edges[found + PASSAGE_WORDS] -= 1
            yield _cut(texts[i], places[i] or [], words.starts[a:b] - at, np.cumsum(edges[:-1]) > 0)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = RUN_LINES) -> DataFrame:
    """``docs`` without repeated runs and passages, and ``n_removed``, the
    lines taken out, whole or in part.

    The first occurrence of everything stays. A null text or id keeps its row
    unchanged with ``n_removed`` 0. Rows that share an id count as one document
    and lose the same lines. An input column ``n_removed`` is replaced.
    """
    kept = [c for c in docs.columns if c != "n_removed"]
    free = lambda name: free("_" + name) if name in docs.columns else name
    key, places, found = free("_id"), free("_places"), free("_passages")
    lines = repeated_lines(docs, doc_id, text, width).withColumnRenamed("doc_id", key)
    passages = repeated_passages(docs, doc_id, text).withColumnRenamed("doc_id", key)
    none = F.array().cast("array<long>")
    gone = lines.join(passages, key, "full").select(key, F.col("places").alias(places), F.coalesce("passages", none).alias(found))
    # Texts without a match have nothing to lose and pass as they are.
    joined = docs.select(kept).join(gone, F.col(doc_id) == F.col(key), "left").select(
        *[F.col(c).cast("binary").alias(c) if c == text else F.col(c) for c in kept], places, found)
    at = kept.index(text)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, places, found = batch.columns
            found = [p.values.to_numpy() if p.is_valid else None for p in found]
            rows = list(_remove(columns[at].to_pylist(), places.to_pylist(), found))
            columns[at] = pa.array([t for t, _ in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in rows], pa.int32())], names=[*kept, "n_removed"])

    rebuilt = joined.mapInArrow(rebuild, joined.select(*kept, F.lit(0).alias("n_removed")).schema)
    return rebuilt.select(*[F.col(c).cast("string").alias(c) if c == text else F.col(c) for c in kept], "n_removed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its remaining text and the number of lines removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
