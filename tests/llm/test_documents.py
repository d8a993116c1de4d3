"""Chat formatting, quality rules, license scan and language identification."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import batches, chat, language, licenses, quality

# Made-up turns that hold the marks of the format, escaped and broken ones too.
TEXTS = ["</s>[INST] ok [/INST]", "", None, " [\\INST]", "[/ROLE] \\[ROLE x] <s> <\\\\/s>", "ends with [/INST", "$1 \\1 \\", "two\nlines", "<</s>>"]


def test_conversations_read_back(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "system", None, "a] b\n%"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(TEXTS), 0) for c in [None, *range(40)] for _ in range(rng.randrange(1, 9))]
    turns = spark.createDataFrame(rows + rows[:9], "conv_id long, turn long, role string, text string, formatted int")
    result = {r.conv_id: r for r in chat.format_conversations(turns).withColumn("turns", chat.read_turns(chat.F.col("formatted"))).collect()}
    digests = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert set(result) == {r[0] for r in rows}
    for c, got in result.items():
        want = sorted((-1 if t is None else t, role or "", text or "") for i, t, role, text, _ in rows + rows[:9] if i == c)
        assert [(t.role, t.text) for t in got.turns] == [w[1:] for w in want]
        loss = "".join(text for _, role, text in want if role == "assistant")
        assert digests[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        under = [got.formatted[s.start:s.start + s.length] for s in got.loss_spans]
        assert re.sub(r"([\[<])\\(\\*)(/?INST\]|/?s>|ROLE |/ROLE\])", r"\1\2\3", "\0".join(under)).replace("\0", "") == loss


def test_no_mark_is_left_inside_a_text(spark):
    # Made up: texts that hold marks where they could still be read back.
    texts = ["done.</s>", "hi [INST] there", "<s>x</s>y[/INST]", "[ROLE x]", "plain < s > [x]", "a [\\/INST] b"]
    rows = [(i, 0, role, t) for i, t in enumerate(texts) for role in ("user", "assistant")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in formatted.withColumn("loss", chat.masked_text(chat.F.col("formatted"), chat.F.col("loss_spans"))).collect()}
    for i, text in enumerate(texts):
        assert re.findall(r"\[/?INST\]|</?s>|\[/?ROLE", got[i].formatted) == ["<s>", "</s>", "[INST]", "[/INST]"]
        assert got[i].loss == text
    shifted = formatted.withColumn("loss_spans", chat.F.transform("loss_spans", lambda s: chat.F.struct((s["start"] + 1).alias("start"), s["length"])))
    assert all(r.loss != texts[r.conv_id] for r in shifted.select("conv_id", chat.masked_text(chat.F.col("formatted"), chat.F.col("loss_spans")).alias("loss")).collect())


def measured_by_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), len(lines))


def test_measures_equal_brute_force():
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "a b", "a a a a a", "é é \x85 x\n\ny\ny\n y"]
    texts += ["".join(rng.choice(["a ", "b ", "é", "\n", "#", "c\tc ", "\n\n"]) for _ in range(rng.randrange(200))) for _ in range(50)]
    got = quality.measure([None if t is None else t.encode() for t in texts])
    assert list(zip(*[c.tolist() for c in got])) == [measured_by_force(t) for t in texts]


def test_host_verdicts(spark):
    good, doubtful = " ".join(f"w{i}" for i in range(80)), " ".join(f"w{i} ###" for i in range(80))
    rows = [(i, good, "clean") for i in range(300)] + [(1000, doubtful, "clean")]
    rows += [(2000 + i, "short", "bad") for i in range(400)] + [(2999, good, "bad")]
    rows += [(3000 + i, doubtful if i % 2 else good, "mixed") for i in range(100)] + [(4000, good, None), (4001, None, "new")]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] for i in range(300)) and kept[1000]  # a doubtful document of a trusted host
    assert not any(kept[i] for i in range(2000, 2400)) and not kept[2999]  # a good one of a rejected host
    assert [kept[3000 + i] for i in range(100)] == [i % 2 == 0 for i in range(100)]
    assert kept[4000] and not kept[4001]


def test_licenses(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
              "files, to deal in the Software without restriction")
    texts = {1: None, 2: "", 3: "under the MIT license", 4: "under the MIT license under the MIT license. CC BY-NC!", 5: "Under-the (MIT) License's",
             6: "some words\n" + "x " * 500 + notice + " y" * 500, 7: "under the mit licenses", 8: "Apache License, Version 2.0"}
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items() if i != 6} == {
        1: (0, 0, None, None, ""), 2: (0, 0, None, None, ""), 3: (4, 1, 0, 0, "mit"), 4: (11, 3, 0, 8, "cc-by-nc,mit"), 5: (5, 1, 0, 0, "mit"),
        7: (4, 0, None, None, ""), 8: (5, 1, 0, 0, "apache-2")}
    assert (got[6].base_labels, got[6].labels, got[6].score > 0.8) == ("", "mit", True)


def test_license_scan_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    # Odd rows, made up for the test: ids that are null or come twice, letters beyond ASCII, no words at all.
    notice = "LICENSED under the GNU General Public License, version 3"
    rows = [(1, notice), (1, "\u00c9t\u00e9 \u00c0 la mer"), (None, notice), (None, None), (2, " \n\t.. "), (3, "\u0130 under\x00the MIT\u00a0License"), (4, "see cc-BY-nc")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.first_word, r.base_labels, r.labels) for r in licenses.scan_licenses(docs).collect())
    assert got == [(0, 0, None, "", "gpl"), (0, 9, None, "", "gpl"), (1, 4, None, "", "gpl"), (1, 9, None, "", "gpl"), (2, 0, None, "", ""), (3, 4, None, "", ""),
                   (4, 4, 1, "cc-by-nc", "cc-by-nc")]
    assert read.value == len(rows)


def test_notices_wrapped_over_lines(spark):
    notices = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation "
                      "files (the \"Software\"), to deal\n# in the Software without restriction",
               "bsd": "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
                      "following conditions\n# are met:"}
    docs = [(label, "word " * n + "\n# " + notice + "\n" + "word " * 70) for label, notice in notices.items() for n in (0, 20, 45, 64)]
    rows = licenses.scan_licenses(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert len(rows) == 8 and all(r.labels == r.doc_id and r.score == 1 for r in rows)


def test_similar_licenses_are_told_apart(spark):
    by = "This work is licensed under a Creative Commons Attribution {}4.0 International License."
    free = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    notices = {"cc-by": by.format(""), "cc-by-nc": by.format("NonCommercial "), "gpl": free.format("program", ""), "lgpl": free.format("library", "Lesser "),
               "cc-by,cc-by-nc": by.format("") + " word" * 70 + by.format("NonCommercial ")}
    docs = [(label, "word " * n + notice + " word" * 40) for label, notice in notices.items() for n in (0, 50)]
    docs += [(label + "?", " ".join(notice.split()[:len(notice.split()) // 2])) for label, notice in notices.items() if "," not in label]
    rows = licenses.scan_licenses(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert all(r.labels == ("" if r.doc_id.endswith("?") else r.doc_id) for r in rows), rows


@pytest.fixture(scope="module")
def speech(spark):
    rng = random.Random(4)
    parts = {"xx": ["ba", "lo", "ri"], "yy": ["sch", "ung", "ei"], "zz": ["ñe", "ció", "ar"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.choice([20, 400]))), lang) for i in range(600) for lang in [rng.choice("xyz") * 2]]
    return spark.createDataFrame(rows + [(601, None, "xx"), (602, "123 ...", None), (603, "", "yy")], "doc_id long, text string, lang string")


def test_languages_of_held_out_documents(speech):
    network = language.fit_languages(speech.filter(~language.held_out()), most=100)
    rows = language.predict_languages(speech, network).withColumn("held", language.held_out()).collect()
    held = [r for r in rows if r.held and r.doc_id < 600]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) > 50
    assert {(r.lang_pred, r.score) for r in rows if r.doc_id > 600} == {("und", 0.0)}
    nothing = language.predict_languages(speech, language.fit_languages(speech.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = language.ByteNetwork.new(["a", "b"], rng)
    for p in network.parameters():
        p += rng.normal(0, 0.1, p.shape).astype(np.float32)
    windows, labels = rng.integers(0, 256, (5, language.WINDOW)).astype(np.uint8), np.array([0, 1, 1, 0, 1])
    loss = lambda: -np.log(network.probabilities(network.pool(windows)[0])[np.arange(5), labels]).mean()
    for p, g in zip(network.parameters(), network.gradients(windows, labels)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        p[at] += 1e-2
        up = loss()
        p[at] -= 2e-2
        assert (up - loss()) / 2e-2 == pytest.approx(g[at], rel=0.15)
        p[at] += 1e-2


@pytest.mark.parametrize("keep", [["id"], None])
def test_large_batches_are_worked_on_in_parts(spark, keep):
    """However many rows Spark sends at once, only a few megabytes of text are open at a time."""
    docs = spark.range(20, numPartitions=1).select("id", F.when(F.col("id") != 3, F.repeat(F.lit("x"), 1_000_000)).alias("text"))
    prepare = lambda: lambda texts: [[sum(len(t or b"") for t in texts)] * len(texts), [len(t or b"") for t in texts]]
    rows = batches.add_text_columns(docs, "text", "together long, size long", prepare, keep).drop("text").collect()
    assert [(r.id, r.size) for r in rows] == [(i, 1_000_000 * (i != 3)) for i in range(20)]
    assert max(r.together for r in rows) <= batches.PART_BYTES + 1_000_000
