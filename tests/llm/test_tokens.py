"""Encoding, its files and its counts, against the tokenizer libraries."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from podium.llm import bpe, sequence_files, token_sections

# Made up for the test, with control strings, odd white space and broken words.
TEXTS = ["", None, " ", "a", "The cat isn't here,  it's\n\n\tthere. ", "aaaaaaaaaaaaaaa bbbbbbbb aaaa", "x<|endoftext|> y<|endoftext|>",
         "ÉTÉ été 日本語 \U0001f600 é​", "a\r\n b\x1c\x1dc  d　　e", "12345 6,7;;8 <|ENDOFTEXT|>", "ΣΑΣ İx ǅ", "word " * 3000, "a", "a"]


@pytest.fixture(scope="module")
def docs(spark):
    # A column of the result's name in the input is replaced.
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_byte_pair_codec_equals_library(docs, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in bpe.encode_and_decode(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(rows[i].token_ids), "<u4").tolist() == want
        assert rows[i].n_tokens == len(want)
        assert rows[i].decoded == library.decode(want, skip_special_tokens=False) == (text or "")


def test_half_a_character_decodes_like_library(vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    codec, library = bpe.BytePairCodec(open(path).read()), Tokenizer.from_file(path)
    ids = codec.encode(["日本語"])[0]
    for cut in range(len(ids)):
        assert codec.decode(ids[cut:]) == library.decode(ids[cut:].tolist(), skip_special_tokens=False)


def test_sequence_files_read_back(spark, docs, vocabularies, tmp_path):
    path = f"{vocabularies}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    files = sequence_files.write_sequences(docs.repartition(3), path, str(tmp_path / "out"), end_id=2, length=16)
    rows = sorted(sequence_files.read_documents(files).collect(), key=lambda r: r.doc_id)
    want = [np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in TEXTS]
    assert [r.n_tokens for r in rows] == [len(w) for w in want]
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(w.tobytes()) for w in want]
    # Any sequence can be read without the others.
    found = []
    for f in sorted(files.collect(), key=lambda r: r.part):
        for number in range(-(-f.n_tokens // 16)):
            ids, mask = sequence_files.read_sequence(f.file, number)
            found += ids[mask].tolist()
    assert found == np.concatenate(want).tolist()


def test_no_documents_give_no_files(spark, docs, vocabularies, tmp_path):
    files = sequence_files.write_sequences(docs.limit(0), f"{vocabularies}/word_bpe_49k.json", str(tmp_path / "none"), end_id=2)
    assert files.count() == 0 and sequence_files.read_documents(files).count() == 0


@pytest.mark.parametrize("rule", ["first", "last"])
def test_line_tokens_add_up(docs, vocabularies, rule):
    library = Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    for r in token_sections.count_line_tokens(docs, f"{vocabularies}/byte_bpe_50k.tiktoken", rule=rule).collect():
        text = r.text or ""
        assert "".join(text[s.start:s.end] for s in r.sections) == text
        assert all(s.end == len(text) or text[s.end - 1] == "\n" for s in r.sections)
        assert sum(s.n_tokens for s in r.sections) == len(library.encode(text, add_special_tokens=False).ids)


def test_boundary_rules():
    tokens, sections = np.array([2, 5, 6]), np.array([3, 6])  # the second token lies in both sections
    assert token_sections.count_by_section(tokens, sections, "first").tolist() == [2, 1]
    assert token_sections.count_by_section(tokens, sections, "last").tolist() == [1, 2]


def test_very_long_white_space(vocabularies):
    with open(f"{vocabularies}/byte_bpe_50k.tiktoken", "rb") as f:
        encoding, sizes = token_sections._encoding(f.read())
    for text in ("x" + " " * 12_000 + "y", "x\n" + "\n\t" * 6_000, " " * 11_000 + "\xa0y" + " " * 10_000 + "\n z"):
        assert token_sections.encode_all(encoding, text).tolist() == encoding.encode_ordinary(text)
    assert sizes[token_sections.encode_all(encoding, "a" + " " * 1_500_000 + "b")].sum() == 1_500_002
