"""Packed sequences hold every token of every document once."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.packing import cut_documents, join_sequences, pack_lengths, pack_pieces, place_pieces
from podium.llm.sequence_files import word_encoder

SCHEMA = "doc_id long, text string, sequence_id string, offset int"


def test_each_piece_goes_where_the_sum_of_squares_is_smallest():
    lengths, length = np.random.default_rng(3).integers(1, 11, 300), 10
    placed, n = place_pieces(lengths, length)
    gaps: dict[int, int] = {}
    squares = lambda g: sum(list(g.values()).count(k) ** 2 for k in range(1, length))
    for size, sequence in zip(lengths.tolist(), placed.tolist()):
        moves = [gaps | {s: g - size} for s, g in [*gaps.items(), (len(gaps), length)] if g >= size]
        gaps[sequence] = gaps.get(sequence, length) - size
        assert gaps[sequence] >= 0 and squares(gaps) == min(map(squares, moves))
    assert n == len(gaps)


@pytest.mark.parametrize("n", [1, 50, 3000])
def test_few_gaps_are_left(n):
    lengths = np.minimum(np.random.default_rng(n).lognormal(6, 1.2, n).astype(int) + 1, 2048)
    placed = pack_lengths(lengths, 2048)
    fill = np.bincount(placed, weights=lengths)
    assert fill.max() <= 2048 and fill.min() > 0
    assert len(fill) <= 1.02 * lengths.sum() / 2048 + 1


def test_long_pieces_that_fit_with_nothing():
    assert pack_lengths(np.full(500, 6), 10).max() == 499


def test_tokens_come_back(spark, vocabularies):
    words = "the quick brown fox jumps over a lazy dog again ".split()
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(words, rng.integers(1, 200))), "x", 1) for i in range(300)]
    rows += [(7, None, "x", 1), (None, "", "x", 1), (None, "word " * 1000, "x", 1), (8, "same", "x", 1), (8, "same", "x", 1)]
    path = f"{vocabularies}/word_bpe_49k.json"
    pieces = cut_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), path, end_id=0, length=64, with_ids=True)
    packed = pack_pieces(pieces.withColumn("offset", F.lit("x")), 64, group_pieces=100)
    placed, sequences = packed.collect(), {r.sequence_id: r.token_ids for r in join_sequences(packed).collect()}
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for _, t, *_ in rows)
    documents = []
    for r in sorted(placed, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.piece)):
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == r.token_ids and r.start == 64 * r.piece
        documents.append(r.token_ids)
    assert sum(map(len, sequences.values())) == sum(map(len, documents)) == sum(map(len, expected))
    assert all(len(s) <= 64 for s in sequences.values()) and len(sequences) <= 1.05 * sum(map(len, expected)) / 64 + 1
    short = sorted(r.token_ids for r in placed if r.start == 0 and r.length < 64)
    assert short == [e for e in expected if len(e) < 64]


def test_empty_table(spark, vocabularies):
    pieces = cut_documents(spark.createDataFrame([], SCHEMA), f"{vocabularies}/word_bpe_49k.json", end_id=0)
    assert pack_pieces(pieces).collect() == []


def test_words_have_the_ids_of_the_whole_text(vocabularies):
    """Each kind of word takes its own way through the tokenizer, on the task's one thread."""
    path = f"{vocabularies}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as f:
        encoder = word_encoder(f.read())
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
    # Made up for the test: capitals, accents, marks, digits and other scripts.
    texts = ["Plain words, then plain words again.", "CAFÉ café İstanbul Straße", "<|Foo|> Bar it's 12a\tq", "", "你好 Привет, (a,b)  ... x"]
    for _ in range(2):  # the second time all words are known
        ids, ends = encoder.encode([t.encode() for t in texts])
        got = [part.tolist() for part in np.split(ids, ends[:-1])]
        tokenizer = Tokenizer.from_file(path)
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
