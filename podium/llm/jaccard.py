"""Documents whose sets of word shingles are nearly equal.

Two documents are linked when their shingle sets have a Jaccard similarity of
at least a threshold; linked documents form groups. Candidates come from
PartEnum signatures: sets are put in bands by size, so similar sets lie in the
same or the next band, and two similar sets of a band differ in at most k
shingles. The shingles are dealt to parts by hash, so few differences leave some
parts as they are; enumerated subsets of parts are hashed, and similar sets agree
in one whole subset. Small sets have groups of three parts, of which any two are
a subset, and always share a signature. In large sets so many differences fall on
each other that single parts are enough, fewer than differences.

A signature may be shared by a large part of the corpus, so its documents are
never paired with each other. Each is compared with the first of them. Where
that leaves a signature's documents in different groups, their rarest shingles
decide which pairs can still be similar (a prefix filter), and these are
compared too. No link is lost.
"""

from __future__ import annotations

from functools import lru_cache
from math import exp

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.batches import add_text_columns
from podium.llm.components import components
from podium.llm.words import chunks, hash_words, mix, shingles
from podium.session import materialize

SHINGLE_WORDS = 3
#: The threshold in percent, so that comparisons are exact.
PERCENT = 90
#: Sets with at least this many differences are large. If they are very large,
#: there are as many parts as leave UNTOUCHED of them in common on average.
MANY, UNTOUCHED = 20, 25

@lru_cache(None)
def band_tops(percent: int) -> np.ndarray:
    """The largest set size of each band; similar sets lie in one band or in two neighbours."""
    tops = [0]
    while tops[-1] < 2**40:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array(tops[1:])


def most_differences(size: int, percent: int) -> int:
    """How many shingles two similar sets of up to ``size`` can have that the other lacks."""
    return 2 * size * (100 - percent) // (100 + percent)


def _dealt(own: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A sorted set of shingles dealt to ``parts`` by hash: a sum and the number of shingles of each part."""
    part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own ^ np.uint64(0x5851F42D4C957F2D)))])
    return sums[cuts[1:]] - sums[cuts[:-1]], np.diff(cuts)


def _labels(n: int, label: int) -> np.ndarray:
    return mix(np.arange(n, dtype=np.uint64) + mix(np.full(1, label, np.uint64)))


def _subset_signatures(own: np.ndarray, k: int, label: int, depth: int = 0) -> list[np.ndarray]:
    """Signatures of which sets with at most ``k`` differences share one.

    Of k // 2 + 1 groups of parts, one has a single difference or none, so two
    of its three parts agree. Every two parts of a group are a signature.

    All sets without shingles in two such parts would share that signature.
    They are dealt to parts anew under its name; those that agree there still
    share a signature.
    """
    sums, sizes = (x.reshape(-1, 3) for x in _dealt(own, 3 * (k // 2 + 1)))
    labels = _labels(sums.size, label)
    pairs = mix((sums.sum(axis=1, keepdims=True) - sums).ravel() + labels)
    empty = ((sizes.sum(axis=1, keepdims=True) - sizes) == 0).ravel()
    out = [pairs[~empty]]
    if depth < 3:
        for name in labels[empty].tolist():
            out += _subset_signatures(np.sort(mix(own + np.uint64(name))), k, name, depth + 1)
    return out


@lru_cache(None)
def part_count(k: int) -> int:
    """Parts for sets with up to ``k`` differences: one more than these, which
    leaves at least one as it is, or as few as leave UNTOUCHED on average. Then
    the chance that none is left is below 1 in 10**10."""
    parts = k + 1
    while (parts - 1) * exp(-k / (parts - 1)) >= UNTOUCHED:
        parts -= 1
    return parts


def signatures(own: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a sorted set of shingles: one for the set as a whole
    and those of its parts, in its own band and together with the next."""
    out, tops = [mix(own.sum(keepdims=True) + np.uint64(len(own)))], band_tops(percent)
    band = int(np.searchsorted(tops, len(own)))
    for label in (band, band + 1):
        k = most_differences(int(tops[label]), percent)
        if k >= MANY:
            sums, sizes = _dealt(own, part_count(k))
            out.append(mix(sums + _labels(len(sums), label))[sizes > 0])
        elif k:
            out += _subset_signatures(own, k, label)
    return np.concatenate(out)


def shingle_sets(texts: list[bytes | None], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted set of shingles of ``width`` words of each text; A-Z count as a-z."""
    out = []
    texts = [t or b"" for t in texts]
    for begin, end in chunks(texts):
        words = hash_words(texts[begin:end], lower=True)
        out += [np.unique(shingles(words.hashes[a:b], width)) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    return out


def _similar(percent: int):
    """Whether two sets, given by their sizes and the shingles of both, are linked."""
    common = F.size(F.array_intersect("a_set", "b_set"))
    return 100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are similar."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(_similar(percent)).select("a", "b")


def _across_groups(shared: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a signature somewhere and may be similar.

    Two similar sets of the sizes m and n have o = ceil(p (m + n) / (100 + p))
    shingles in common. With all shingles in one order, rarest first, the first
    common one therefore has at least o - 1 others behind it in both sets.
    """
    member = shared.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    torn = member.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    open_ids = materialize(member.join(torn, "signature").select("id", "group").distinct())
    rows = sets.join(open_ids, "id").select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # A shingle that only one set has comes before all others and pairs nothing.
    common = rows.withColumn("count", F.count("*").over(Window.partitionBy("shingle"))).filter("count > 1")
    order = Window.partitionBy("id").orderBy("count", "shingle")
    alone = F.col("n") - F.count("*").over(Window.partitionBy("id"))
    placed = common.withColumn("behind", F.col("n") - alone - F.row_number().over(order) + 1)
    # The smallest partner has p percent of the size, which bounds o from below.
    least = F.ceil(percent * (F.col("n") + F.ceil(F.col("n") * percent / 100)) / (100 + percent))
    placed = materialize(placed.filter(F.col("behind") >= least).select("id", "n", "shingle", "behind").join(open_ids, "id"))
    side = lambda name: placed.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "group", "n", "behind")])
    needed = F.ceil(percent * (F.col("a_n") + F.col("b_n")) / (100 + percent))
    return (side("a").join(side("b"), "shingle")
            .filter((F.col("a_id") > F.col("b_id")) & (F.col("a_group") != F.col("b_group")) & (F.least("a_behind", "b_behind") >= needed))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT,
                    width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document: the
    size of its shingle set and the smallest id in its group.

    A document of fewer than ``width`` words has one shingle. A null text or one without
    words has none and is linked with nothing. A row with a null id is a group
    of its own without an id. Rows with equal ids are one document in the
    groups; the links of all their texts count.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    of_sets = lambda table, ddl, f: add_text_columns(table, "text", ddl, lambda: lambda t: [[f(s) for s in shingle_sets(t, width)]], keep=["doc_id"])
    signed = of_sets(texts.filter("doc_id is not null"), "signatures array<long>", lambda s: signatures(s, percent).view(np.int64) if len(s) else [])
    signed = signed.select(F.col("doc_id").alias("id"), F.explode("signatures").alias("signature"))
    same = Window.partitionBy("signature")
    shared = materialize(signed.select("id", "signature", F.min("id").over(same).alias("first"), F.max("id").over(same).alias("last"))
                         .filter("first < last").drop("last"))
    involved = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = of_sets(texts.join(involved, "doc_id", "left_semi"), "shingles array<long>", lambda s: s.view(np.int64))
    sets = materialize(sets.withColumnRenamed("doc_id", "id"))
    links = materialize(_compare(shared.filter("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(), sets, percent))
    groups = materialize(components(links))
    more = materialize(_compare(_across_groups(shared, groups, sets, percent), sets, percent))
    if not more.isEmpty():
        groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))
    # Counting the sets again is cheaper than storing all signatures with the sizes.
    return (of_sets(texts, "n_shingles long", len).join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
