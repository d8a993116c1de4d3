"""From raw documents to token ids of a clean training corpus.

Each stage takes the documents that the one before has kept, as a table, and
returns those that it keeps, with the same columns; the last returns their
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.bpe import encode_and_decode
from podium.llm.contamination import find_items
from podium.llm.jaccard import near_duplicates
from podium.llm.language import WINDOW, fit_languages, predict_languages
from podium.llm.line_dedup import drop_repeated_lines
from podium.llm.vocabularies import vocabulary
from podium.session import new_output_dir

#: Documents are near-duplicates when their sets of shingles of so many words
#: have at least this Jaccard similarity in percent.
NEAR_WORDS, NEAR_PERCENT = 5, 80
#: A longer text is in no known language if none has this probability.
LEAST_PROBABILITY = 0.4


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts, those without a letter, and
    longer ones that are like none of the labelled languages.

    A short text says too little to be dropped. Without any labels every text with a letter stays.
    """
    written = docs.filter(F.col("text").rlike(r"\p{L}"))
    network = fit_languages(docs)
    if network is None:
        return written
    # The other columns travel as one value, so none can clash with the prediction.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    known = predict_languages(written.select(others, "text"), network)
    likely = (F.col("score") >= LEAST_PROBABILITY) | (F.octet_length("text") < WINDOW)
    return known.filter(likely).select("others.*", "text").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out runs of lines that stood earlier in the corpus, and documents of which nothing is left."""
    left = drop_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.filter(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    copies = near_duplicates(docs, percent=NEAR_PERCENT, width=NEAR_WORDS).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they stand for exactly its text."""
    coded = encode_and_decode(docs, vocabulary(None, "byte_bpe_50k.json"))
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", (F.col("decoded") == F.col("text")).alias("exact"))


STAGES = [
    ("language", keep_languages),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
