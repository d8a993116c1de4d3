"""Token counts of the sections of a document.

A token may reach over the end of a section, so encoding each section by itself
counts other tokens than the document has. Here a document is encoded once;
the tokens' places in the text are matched with the places of the sections,
and an explicit rule says which section a token on a boundary counts for. The
counts of a document's sections therefore add up to its tokens.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import add_text_columns
from podium.llm.bpe import WORDS
from podium.llm.vocabularies import vocabulary

#: Runs of white space (as Unicode lists it) on which the encoding's pattern would run out of steps.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

SECTIONS = "sections array<struct<start:long,end:long,n_tokens:long>>"


@lru_cache(1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the bytes that each token stands for."""
    of_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(of_bytes.values()) + 1, np.int64)
    sizes[list(of_bytes.values())] = list(map(len, of_bytes))
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=of_bytes, special_tokens={}), sizes


def encode_all(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of ``text``. A very long run of white space is one word, but
    for its last character if text follows, and is encoded as such."""
    parts, begin = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[begin:run.start()], disallowed_special=()), encoding._encode_single_piece(text[run.start():end])]
        begin = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[begin:], disallowed_special=())]).astype(np.int64)


def count_by_section(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, from the last places of tokens and sections.

    A token that lies in several sections counts for the one with its
    ``first`` byte or for the one with its ``last`` byte, as ``rule`` says.
    """
    place = token_ends - 1 if rule == "last" else np.concatenate([[0], token_ends[:-1]])[:len(token_ends)]
    return np.bincount(np.searchsorted(section_ends, place, side="right"), minlength=len(section_ends))


def line_ends(text: bytes) -> np.ndarray:
    """Where the lines of a text end; a newline belongs to the line before it."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return breaks if len(breaks) and breaks[-1] == len(text) else np.append(breaks, len(text))


def count_line_tokens(docs: DataFrame, ranks: str, text: str = "text", rule: str = "first",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``sections``: the lines of each text with their first character,
    the character after their last, and their tokens.

    ``ranks`` is the path of a vocabulary with one token and its rank a line. A
    null or empty text has one empty section without tokens.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    with open(ranks, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        encoding, sizes = _encoding(vocabulary.value)

        def sections(text: bytes | None) -> list[dict]:
            text = text or b""
            ids = encode_all(encoding, text.decode("utf-8", "replace"))
            ends = line_ends(text)
            counts = count_by_section(np.cumsum(sizes[ids]), ends, rule)
            # Bytes that begin a character, up to each place.
            characters = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])[ends].tolist()
            return [{"start": a, "end": b, "n_tokens": n} for a, b, n in zip([0, *characters], characters, counts.tolist())]

        return lambda texts: [[sections(t) for t in texts]]

    return add_text_columns(docs, text, SECTIONS, prepare, keep)


def document_line_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every line of every document: ``doc_id``, ``line`` (from 0),
    ``start``, ``end`` and ``n_tokens``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = count_line_tokens(docs, vocabulary(ranks, "byte_bpe_50k.tiktoken"), keep=["doc_id"])
    return counted.select("doc_id", F.posexplode("sections").alias("line", "section")).select("doc_id", "line", "section.*")
