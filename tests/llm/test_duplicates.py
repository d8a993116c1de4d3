"""Line removal, near-duplicates and benchmark search, against brute force."""

import random

import numpy as np
import pytest

import corpus_pipeline
from podium.llm import contamination, jaccard, line_dedup
from podium.llm.components import components


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def groups_by_force(texts, percent, width=3):
    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "one", "one two", "two one", "a b c", "a b c"]
    for size in (8, 11, 12, 20, 30, 60, 200):
        base = words(rng, size)
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 4, 5, 6):  # copies of copies make chains
            base = list(base) if edits % 2 else texts[-1].split()
            for _ in range(edits):
                base[rng.randrange(len(base))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(jaccard.near_duplicates(docs, percent=percent, width=width).collect())
    sizes, groups = groups_by_force(texts, percent, width)
    assert [r.n_shingles for r in rows] == sizes
    assert [r.component_id for r in rows] == groups


def test_pipeline_drops_copies_with_a_few_changed_words(spark):
    text = words(random.Random(8), 200)
    copy = [f"x{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(text)]  # 176 of 216 shingles of five words in common
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(copy)), (3, "something else")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


@pytest.mark.parametrize("percent", [80, 90])
def test_long_documents_have_fewer_signatures_than_shingles(percent):
    own = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    assert len(jaccard.signatures(own, percent)) < len(own)


def test_groups_of_odd_tables(spark):
    schema = "doc_id long, text string, component_id string"
    assert jaccard.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = jaccard.near_duplicates(spark.createDataFrame([(None, "a b c", ""), (4, "a b c", ""), (3, "a b c", "")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (3, 3), (4, 3)]


def test_components_of_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(201, 200), (200, 201), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def lines_by_force(texts, width):
    seen, gone = set(), {}
    for i, text in enumerate(texts):
        lines = [(p, x.strip(" \t\r")) for p, x in enumerate((text or "").split("\n")) if x.strip(" \t\r")]
        for k in range(len(lines)):
            long = len(lines[k][1]) >= line_dedup.LONG_LINE or len(lines[k][1].split()) >= line_dedup.LONG_LINE_WORDS
            for n in {width} | ({1} if long else set()):
                run = lines[k:k + n]
                if len(run) == n:
                    key = tuple(x for _, x in run)
                    if key in seen:
                        gone.setdefault(i, set()).update(p for p, _ in run)
                    seen.add(key)
    return [None if t is None else "\n".join(x for p, x in enumerate(t.split("\n")) if p not in gone.get(i, ())) for i, t in enumerate(texts)]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    runs = [[f"line {rng.randrange(30)}" for _ in range(rng.randrange(2, 8))] for _ in range(12)]
    texts = [None, "", "\n\n", "a\na\na\na\na\na", "L" * 400, "x\n" + "L" * 400 + "\ny"]
    texts += [f"{i}\n" + " ".join("ab" * n) + f"\n{i}" for n in (24, 25) for i in range(2)]  # 48 and 50 words
    for _ in range(60):
        lines = [x for _ in range(rng.randrange(4)) for x in (*rng.choice(runs), rng.choice(["", "  ", f"own {rng.random()}"]))]
        texts.append("\n".join(lines))
    docs = spark.createDataFrame([(i, t, 1.0, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_removed double, _id int, _places string")
    rows = sorted(line_dedup.drop_repeated_lines(docs).collect())
    assert [r.text for r in rows] == lines_by_force(texts, line_dedup.RUN_LINES)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_long_passages_go_wherever_lines_break(spark):
    rng = random.Random(6)
    a, b, c = (" ".join(words(rng, n)) for n in (37, 40, 50))
    texts = {1: f"{a}\n{b}", 2: f"mine\n{a}\n{b}\nalso mine", 3: f"before {a}\n{b} after  it", 4: f"é {a} {b}\n\nend ",
             5: f"{c} one", 6: f"{c} two", 7: f"x {a} {b} y {a} {b}", 8: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (texts[1], 0), 2: ("mine\nalso mine", 2), 3: ("before\nafter  it", 2), 4: ("é\n\nend ", 1),
                   5: (texts[5], 0), 6: (texts[6], 0), 7: ("x y", 1), 8: (None, 0)}
    within = spark.createDataFrame([(1, f"{a} {b}\nand {a} {b}"), (None, f"{a} {b} {a} {b}")], "doc_id long, text string")
    assert {r.text for r in line_dedup.drop_repeated_lines(within).collect()} == {f"{a} {b}\nand", f"{a} {b} {a} {b}"}


def test_no_long_passage_of_an_earlier_document_stays(spark):
    rng = random.Random(7)
    pool, texts = words(rng, 400), []
    for i in range(60):
        cuts = [(rng.randrange(330), rng.randrange(45, 70)) for _ in range(3)]
        texts.append(" ".join(w for k, (at, n) in enumerate(cuts) for w in [*pool[at:at + n], f"own{i}.{k}"]))
    seen, want = {}, []
    for i, text in enumerate(texts):
        w = text.split()
        gone = {k + j for k in range(len(w) - 50) if seen.setdefault(tuple(w[k:k + 51]), (i, k)) != (i, k) for j in range(51)}
        want.append(" ".join(x for k, x in enumerate(w) if k not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in sorted(line_dedup.drop_repeated_lines(docs).collect())] == want != texts


@pytest.mark.parametrize("length", [5, 9, 17, 40, 70])
def test_items_are_found_in_long_documents(spark, length):
    rng = random.Random(length)
    items = [(i, " ".join(words(rng, length))) for i in range(8)] + [(8, None), (9, "too short"), (10, "")]
    docs = [(-1, None), (-2, ""), (-3, " ".join(words(rng, 3)))]
    for i in range(60):
        text = words(rng, rng.choice([0, 30, 3000]))
        at = rng.randrange(len(text) + 1)
        docs.append((i, " ".join(text[:at] + ([items[i % 8][1].upper()] if i % 2 else []) + text[at:])))
    found = contamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 8) for i in range(60) if i % 2]
    assert all(r.containment == 1 for r in found)


def test_no_items_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert contamination.find_items(docs, docs.select(docs.doc_id.alias("item_id"), "text").limit(0)).count() == 0
