"""Each stage of the pipeline on small tables, and all of them in a row."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "x") for i, t, lang in rows], SCHEMA)


def speech(rng, parts, n):
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))


def test_languages(spark):
    rng = random.Random(4)
    parts = {"xx": ["ba", "lo", "ri"], "yy": ["sch", "ung", "ei"], "zz": ["ñe", "ció", "ar"]}
    rows = [(i, speech(rng, parts[lang], 100), lang) for i in range(300) for lang in [rng.choice(list(parts))]]
    odd = [(900, None, "xx"), (901, "", None), (902, "12 34 !!", "xx"), (903, "ba", None), (904, "ba", None)]
    # A text made of all three languages in turn is in none of them.
    pieces = [speech(rng, parts[lang], 25).encode()[:120].decode(errors="ignore") for lang in [*parts] * 8]
    mixed = "".join(p + " " * (128 - len(p.encode())) for p in pieces)
    kept = pipeline.keep_languages(spark, table(spark, rows + odd + [(905, mixed, None)]), "")
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    got = {r.doc_id: r.score for r in kept.collect()}
    assert set(got) == {*range(300), 903, 904} and set(got.values()) == {"x"}


def test_without_labels_documents_stay(spark):
    docs = table(spark, [(1, "some words", None), (2, None, None), (3, "...", None)])
    assert [r.doc_id for r in pipeline.keep_languages(spark, docs, "").collect()] == [1]


def test_lines(spark):
    run = "\n".join(f"line {i} of this text" for i in range(5))
    docs = table(spark, [(1, run, "en"), (2, run, "en"), (3, f"own\n{run}", "en"), (4, None, "en"), (5, "", "en")])
    got = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_lines(spark, docs, "").collect()}
    assert got == {1: (run, len(run)), 3: ("own", 3), 4: (None, 0), 5: ("", 0)}


def test_whole_pipeline(spark, tmp_path, vocabularies):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    texts = [" ".join(word() for _ in range(80)) for _ in range(12)]
    item = " ".join(word() for _ in range(20))
    near = texts[0].split()
    near[40] = "changed"
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(20, " ".join(near), "en"), (21, f"{texts[1][:200]} {item} {texts[2][:200]}", "en"), (22, None, None)]
    folder = str(tmp_path)
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in pipeline.run(spark, folder).collect()}
    assert set(got) == set(range(12)) and all(r.exact and 4 * r.n_tokens == len(r.token_ids) > 0 for r in got.values())


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:3]])
def test_empty_table(spark, stage):
    assert stage(spark, table(spark, []), "").collect() == []
