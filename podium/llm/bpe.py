"""Byte-pair encoding and decoding with numpy, many words at a time.

The vocabulary and the merges come from a tokenizer file of the ``tokenizers``
library with a byte-level pre-tokenizer. Texts are split into words; the new
words of a chunk of texts are encoded together: their symbols lie in one flat
array, and each round finds the lowest-ranked pair of every word by a binary
search over the sorted pair keys and merges it wherever it stands.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import add_text_columns
from podium.llm.vocabularies import vocabulary
from podium.llm.words import chunks, take_runs

#: How byte-level vocabularies of this kind split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The characters that ``\\s`` stands for in that pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces between which words always end: what stands between white space, with
#: the space before it. Most pieces occur again and again, so only new ones are
#: split into words.
PIECES = f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: A task remembers the ids of at most about this many pieces.
CACHED_PIECES = 300_000
_NO_PAIR = np.iinfo(np.int64).max
#: No piece starts like this, as white space never stands before another character.
_SPECIAL = "\n special "


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves, the others for the characters from
    code point 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes texts to token ids and decodes ids to text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        vocabulary = spec["model"]["vocab"]
        of_character = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.n_ids = 1 + max([*vocabulary.values(), *self.special.values()])
        self.token_bytes = [b""] * self.n_ids
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(of_character[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for c, b in of_character.items():
            self.of_byte[b] = vocabulary[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.n_ids + vocabulary[b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys)
        self.pair_keys = keys[self.rank]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.words, self.pieces = regex.compile(WORDS), re.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        # Piece number i has the ids cached[begins[i]:begins[i] + lengths[i]].
        self.known: dict[str, int] = {}
        self.cached = np.zeros(0, np.int32)
        self.begins = self.lengths = np.zeros(0, np.int64)
        for token, i in self.special.items():
            self.known[_SPECIAL + token] = len(self.begins)
            self._remember(np.array([i]), np.array([1]))

    def _remember(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        begins = len(self.cached) + np.cumsum(lengths) - lengths
        self.cached = np.concatenate([self.cached, ids.astype(np.int32)])
        self.begins = np.concatenate([self.begins, begins])
        self.lengths = np.concatenate([self.lengths, lengths])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, by binary search."""
        keys = left * self.n_ids + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.rank[at], _NO_PAIR)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        # rank[i] belongs to the pair of the symbols i and i + 1.
        rank = np.full(len(symbols), _NO_PAIR)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            active = lowest != _NO_PAIR
            done.append((word[~active], symbols[~active]))
            symbols, word, rank, lowest = symbols[active], word[active], rank[active], lowest[active]
            hit = rank == lowest
            # In a run of equal symbols every other pair is merged, from the left.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit, 0, place + 1))
            merged = np.flatnonzero(hit & ((place - run) % 2 == 0))
            symbols[merged] = self.merged[lowest[merged]]
            stays = np.ones(len(symbols), bool)
            stays[merged + 1] = False
            merged = (np.cumsum(stays) - 1)[merged]
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            # Only the pairs on either side of a merged symbol are new.
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            rank[changed] = _NO_PAIR
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        if not done:
            return np.zeros(0, np.int64), sizes
        word, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        # White space is a word of its own; a newline sets the others apart.
        blank = [p for p in pieces if p.isspace()]
        pieces = [p for p in pieces if not p.isspace()]
        words = self.words.findall("\n".join(pieces)) + ["\n"] * bool(pieces) + [w for p in blank for w in (p, "\n")]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        ids, lengths = self.merge_words(list(map(str.encode, distinct)))
        numbers = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
        if blank:
            # Every second word is a newline there, whatever the white space is.
            between = np.append(numbers[:-2 * len(blank)] == distinct["\n"], np.tile([False, True], len(blank)))
        else:
            between = numbers == distinct["\n"]
        ids, ends = take_runs(ids, np.cumsum(lengths) - lengths, lengths, numbers[~between])
        ends = ends[np.cumsum(~between)[between]]
        self.known.update(zip(pieces + blank, range(len(self.begins), len(self.begins) + len(ends))))
        self._remember(ids, np.diff(ends, prepend=0))

    def split(self, text: str) -> list[str]:
        """The pieces of a text; special tokens come out whole and marked."""
        if self.specials is None or not any(s in text for s in self.special):
            return self.pieces.findall(text)
        out = []
        for i, part in enumerate(self.specials.split(text)):
            out += [_SPECIAL + part] if i % 2 else self.pieces.findall(part)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.split(t) for t in texts]
        pieces = list(chain.from_iterable(split))
        if len(self.known) > CACHED_PIECES:
            self._forget()
        fresh = set(pieces).difference(self.known)
        if fresh:
            self._learn(list(fresh))
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        ids, ends = take_runs(self.cached, self.begins, self.lengths, numbers)
        cuts = ends[list(accumulate(map(len, split), initial=0))]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join([self.token_bytes[i] for i in ids.tolist()]).decode("utf-8", "replace")


@lru_cache(1)
def _codec(spec: str) -> BytePairCodec:
    """The codec of this Python process, which later tasks find with the
    pieces that earlier ones have learned."""
    return BytePairCodec(spec)


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` (packed little-endian 32-bit integers)
    and ``decoded``, the text that these ids stand for.

    ``tokenizer`` is the path of the tokenizer file on the driver. Whole texts
    are encoded; a null text counts as empty and has no ids. Input columns with
    one of the three names are replaced.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        codec = _codec(spec.value)

        def run(texts: list[bytes | None]) -> tuple[list, list, list]:
            texts = [t or b"" for t in texts]
            ids = []
            for begin, end in chunks(texts):
                ids += codec.encode([t.decode("utf-8", "replace") for t in texts[begin:end]])
            return [len(x) for x in ids], [x.astype("<u4").tobytes() for x in ids], [codec.decode(x) for x in ids]

        return run

    return add_text_columns(docs, text, "n_tokens long, token_ids binary, decoded string", prepare, keep)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_and_decode(docs, vocabulary(tokenizer, "byte_bpe_50k.json"), keep=["doc_id"]).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
