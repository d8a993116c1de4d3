"""Quality rules whose verdict takes a document's host into account.

Each document is measured and held against plain rules. How often the
documents of a host break a rule says more about a doubtful document than the
document alone: the failures are added up by host, each host's failure rate is
shrunk towards the rate of all hosts by a beta prior fitted to the hosts
themselves, and the host's verdict is joined back to its documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import add_text_columns
from podium.llm.words import Words, chunks, hash_words, shingles
from podium.operators.joins import attach_scalars
from podium.session import materialize

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")

#: Fewest words of a document, and largest share (percent) of its words in
#: repeated three-word windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Doubtful documents: more symbols than this share of the characters in
#: words, or more repeated lines than this share of the lines (percent).
MAX_SYMBOL_PERCENT, MAX_DUP_LINE_PERCENT = 10, 30
#: Hosts with a shrunk failure rate up to TRUSTED keep their doubtful
#: documents; hosts above REJECTED lose all documents.
TRUSTED, REJECTED = 0.02, 0.9
#: Greatest weight of the prior, in documents.
MAX_PRIOR = 1000.0
#: Tasks that a host's documents are dealt to for the join with its verdict.
HOST_PARTS = 32

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated_words(words: Words, text_of_word: np.ndarray) -> np.ndarray:
    """Whether each word lies in a three-word window that its text holds twice or more."""
    covered = np.zeros(len(words.hashes), bool)
    if len(covered) < 3:
        return covered
    whole = text_of_word[2:] == text_of_word[:-2]
    at = np.flatnonzero(whole)
    keys = shingles(words.hashes, 3)[at] + text_of_word[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    for k in range(3):
        covered[at[repeated] + k] = True
    return covered


def measure(texts: list[bytes | None]) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text; a null text has none of anything."""
    out = []
    texts = [t or b"" for t in texts]
    for begin, end in chunks(texts):
        part = texts[begin:end]
        words = hash_words(part, lower=False)
        n_words = np.diff(words.offsets)
        text_of_word = np.repeat(np.arange(len(part)), n_words)
        in_word = np.ones(256, bool)
        in_word[list(b" \t\n\x0b\x0c\r")] = False
        in_word[0x80:0xC0] = False  # the later bytes of a code point
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in part]
        out.append([
            n_words,
            np.add.reduceat(in_word[words.buffer].astype(np.int64), words.text_starts),
            np.add.reduceat(_SYMBOLS[words.buffer].astype(np.int64), words.text_starts),
            np.array([len(x) - len(set(x)) for x in lines]),
            np.bincount(text_of_word[_repeated_words(words, text_of_word)], minlength=len(part)),
            np.array([len(x) for x in lines]),
        ])
    return [np.concatenate(columns) for columns in zip(*out)] if out else [np.zeros(0, np.int64)] * 6


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def doubtful() -> Column:
    """Many symbols or many repeated lines."""
    return ((100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"))
            | (100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines")))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Each host with its documents, its failures and its shrunk failure rate.

    The prior is the beta distribution whose mean and variance match the
    hosts' failure rates after the variance due to small hosts is taken out
    (method of moments for the beta-binomial distribution). With fewer than two
    hosts, or hosts that differ no more than by chance, the prior has its
    greatest weight, MAX_PRIOR documents.
    """
    hosts = (measured.filter(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count("*").alias("n"), F.count_if(F.col("failed")).alias("n_failed")))
    n, rate = F.col("n"), F.col("n_failed") / F.col("n")
    totals = hosts.agg(F.count("*").alias("k"), F.sum("n").alias("docs"), F.sum(n * n.cast("double")).alias("squares"),
                       F.try_divide(F.sum("n_failed"), F.sum("n")).alias("mean"), F.sum(n * rate * rate).alias("second"))
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("second") - F.col("docs") * F.col("mean") * F.col("mean") - (F.col("k") - 1) * chance
    between = F.try_divide(spread, F.col("docs") - F.try_divide(F.col("squares"), F.col("docs")) - (F.col("k") - 1))
    weight = F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(MAX_PRIOR), chance / between - 1)))
    prior = totals.select("mean", F.coalesce(weight, F.lit(MAX_PRIOR)).alias("weight"))
    return attach_scalars(hosts, prior).select(
        host, "n", "n_failed", ((F.col("n_failed") + F.col("mean") * F.col("weight")) / (n + F.col("weight"))).alias("rate"))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdict of each document.

    Returns ``doc_id``, ``host``, the columns of ``MEASURES``, ``base_failed``,
    ``doubtful``, ``host_rate`` and ``kept``. A document is kept unless it fails
    a base rule, its host is rejected, or it is doubtful and its host isn't
    trusted. A null text counts as empty, so it fails. A document without a
    host is judged as one of an ordinary host. Repeated rows are judged one by
    one.
    """
    measured = add_text_columns(docs, text, MEASURES, lambda: measure, keep=[doc_id, host])
    measured = (measured.withColumn("base_failed", base_failed()).withColumn("doubtful", doubtful())
                .withColumn("failed", F.col("base_failed") | F.col("doubtful")))
    measured = materialize(measured)
    # One host may have a large part of all documents, so each is dealt to several tasks.
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("_part")
    rates = host_rates(measured, host).select(F.col(host).alias("_host"), F.col("rate").alias("host_rate"), parts)
    rejected = F.coalesce(F.col("host_rate") > REJECTED, F.lit(False))
    trusted = F.coalesce(F.col("host_rate") <= TRUSTED, F.lit(False))
    own_part = F.pmod(F.xxhash64(doc_id), F.lit(HOST_PARTS)) == F.col("_part")
    return (measured.join(rates, (F.col(host) == F.col("_host")) & own_part, "left").drop("_host", "_part", "failed")
            .withColumn("kept", ~F.col("base_failed") & ~rejected & (~F.col("doubtful") | trusted)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document of ``documents``, with its measures."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "host_rate")
