"""Benchmark items inside documents.

An item is short and a document may be long, so their similarity as sets says
little even when the document holds the whole item. Items are therefore put in
partitions by their size, and for each partition a document is cut into
overlapping windows about as large as its items. An item and the window around
it are similar enough for MinHash to bring them together; what it brings
together is then checked exactly: the share of the item's shingles that the
window holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import add_text_columns
from podium.llm.words import chunks, hash_words, shingles
from podium.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: MinHash functions. A window that holds 0.8 of an item agrees with it in 0.19
#: of them or more, so fewer than MIN_AGREE of 64 agree in 2 of 100,000 cases.
FUNCTIONS, MIN_AGREE = 64, 2
#: Bits of the filter that spares windows without any item's minima the join.
#: Its size is fixed; with very many items it lets more windows through.
FILTER_BITS = 1 << 26

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _rng.integers(1, 2**63, (FUNCTIONS, 64), dtype=np.uint64)

ITEM = "size int, level int, keys array<long>, shingles array<long>"
WINDOWS = "windows array<struct<level:int,place:int,keys:array<long>,shingles:array<long>>>"


def _keys(minima: np.ndarray, function: int, level: int) -> np.ndarray:
    return minima ^ _SALTS[function, level]


def fold_case(text: bytes | None) -> bytes:
    """A text in lower case, letters beyond A-Z included."""
    return (text or b"").decode("utf-8", "replace").lower().encode()


def _bits(keys: np.ndarray) -> np.ndarray:
    """The filter's bit for each key."""
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(FILTER_BITS)


def describe_items(texts: list[bytes | None]) -> tuple[list, list, list, list]:
    """The columns of ``ITEM``; level L holds items of up to 2**L shingles."""
    sizes, levels, keys, sets = [], [], [], []
    for t in texts:
        words = hash_words([fold_case(t)], lower=False).hashes
        own = np.unique(shingles(words, SHINGLE_WORDS)) if len(words) >= SHINGLE_WORDS else words[:0]
        level = max(0, int(len(words) - SHINGLE_WORDS).bit_length()) if len(own) else -1
        sizes.append(len(own))
        levels.append(level)
        keys.append(np.array([_keys((own * f).min(), i, level) for i, f in enumerate(_FACTORS)]).view(np.int64) if len(own) else [])
        sets.append(own.view(np.int64))
    return sizes, levels, keys, sets


def _find_windows(texts: list[bytes], levels: list[int], wanted: np.ndarray) -> list[list[dict]]:
    """For each text the windows that may hold an item."""
    words = hash_words([fold_case(t) for t in texts], lower=False)
    counts = np.maximum(np.diff(words.offsets) - SHINGLE_WORDS + 1, 0)
    out: list[list[dict]] = [[] for _ in texts]
    if not counts.any():
        return out
    # A shingle for each word that has four more behind it in its text.
    every = shingles(words.hashes, SHINGLE_WORDS)
    begins = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(texts)), counts)
    every = every[np.arange(len(text)) - begins[text] + words.offsets[text]]
    blocks = {}
    for level in levels:
        # Blocks of 2**level shingles; each window is a block with the next one.
        n = -(-counts // 2**level)
        owner = np.repeat(np.arange(len(texts)), n)
        number = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
        alone = np.append(owner[1:] != owner[:-1], True)
        blocks[level] = begins[owner] + number * 2**level, owner, number, alone
    hits = {level: np.zeros((FUNCTIONS, len(blocks[level][0])), bool) for level in levels}
    values = {level: np.zeros((FUNCTIONS, len(blocks[level][0])), np.uint64) for level in levels}
    for i, factor in enumerate(_FACTORS):
        finer, minima = None, every * factor
        for level in levels:
            starts, _, _, alone = blocks[level]
            # The minima of larger blocks are those of the smaller ones in them.
            at = starts if finer is None else np.searchsorted(finer, starts)
            minima = np.minimum.reduceat(minima, at)
            finer = starts
            window = minima.copy()
            window[:-1] = np.where(alone[:-1], minima[:-1], np.minimum(minima[:-1], minima[1:]))
            keys = _keys(window, i, level)
            bits = _bits(keys)
            hits[level][i] = (wanted[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1
            values[level][i] = keys
    for level in levels:
        starts, owner, number, _ = blocks[level]
        for w in np.flatnonzero(hits[level].sum(axis=0) >= MIN_AGREE).tolist():
            end = min(starts[w] + 2 * 2**level, begins[owner[w]] + counts[owner[w]])
            out[owner[w]].append({"level": level, "place": int(number[w]), "keys": values[level][hits[level][:, w], w].view(np.int64),
                                  "shingles": np.unique(every[starts[w]:end]).view(np.int64)})
    return out


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
               threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of documents and the items they hold: ``doc_id``, ``item_id`` and
    ``containment``, the largest share of the item's five-word shingles that
    one stretch of the document has.

    Letter case and white space don't matter. Items and documents of
    fewer than five words, null or empty texts are never found. A repeated id
    gives its pair once.
    """
    items = add_text_columns(items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")), "text",
                             ITEM + ", bits array<long>", lambda: _items_with_bits, keep=["item_id"]).filter("size > 0")
    items = materialize(items)
    levels = sorted(r.level for r in items.select("level").distinct().collect())
    bits = items.select(F.explode("bits").alias("bit"))
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.toLocalIterator():
        begin = (row.bucket - 1) * 4096
        wanted[begin:begin + 4096] = np.frombuffer(row.map, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def prepare():
        def run(texts: list[bytes | None]) -> list[list]:
            texts, out = [t or b"" for t in texts], []
            for begin, end in chunks(texts):
                out += _find_windows(texts[begin:end], levels, shared.value)
            return [out]
        return run

    windows = add_text_columns(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", WINDOWS, prepare, keep=["doc_id"])
    windows = materialize(windows.select("doc_id", F.explode("windows").alias("w")).select("doc_id", "w.*"))
    place = ["doc_id", "level", "place"]
    pairs = (windows.select(*place, F.explode("keys").alias("key"))
             .join(items.select("item_id", "level", F.explode("keys").alias("key")), ["level", "key"])
             .groupBy(*place, "item_id").agg(F.count_distinct("key").alias("agree")).filter(F.col("agree") >= MIN_AGREE))
    share = F.size(F.array_intersect("shingles", "of_item")) / F.col("size")
    return (pairs.join(windows.select(*place, "shingles").dropDuplicates(place), place)
            .join(items.select("item_id", "size", F.col("shingles").alias("of_item")).dropDuplicates(["item_id"]), "item_id")
            .groupBy("doc_id", "item_id").agg(F.max(share).alias("containment")).filter(F.col("containment") >= threshold))


def _items_with_bits(texts: list[bytes | None]) -> list[list]:
    sizes, levels, keys, sets = describe_items(texts)
    bits = [_bits(np.asarray(k, np.int64).view(np.uint64)).astype(np.int64) + 1 for k in keys]  # Spark's bitmaps count from 1
    return [sizes, levels, keys, sets, bits]


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds an item of ``benchmark``, with the item."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return find_items(read("documents"), read("benchmark"))
