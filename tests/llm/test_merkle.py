"""The tree and its proofs equal those of a plain recursive version."""

import hashlib

from pyspark.sql import functions as F

from podium.llm.merkle import prove_documents

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, hash string, place int, n int"


def leaf(row, text):
    fields = (*row[:4], text)
    return H(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes, at):
    """The root above ``nodes`` and the siblings on the way from node ``at``."""
    beside = []
    while len(nodes) > 1:
        begin = at // 16 * 16
        beside += [x for i, x in enumerate(nodes[begin:begin + 16], begin) if i != at]
        nodes, at = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], beside


def expected(rows, received):
    sources = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        sources.setdefault(r[1], []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r, r[4]) for r in sources[s]] for s in names}
    subroots = [climb(leaves[s], 0)[0] for s in names]
    root, out = climb(subroots, 0)[0], []
    for number, s in enumerate(names):
        for i, r in enumerate(sources[s]):
            changed = leaves[s][:i] + [leaf(r, received(r[4]))] + leaves[s][i + 1:]
            folded = climb(subroots[:number] + [climb(changed, 0)[0]] + subroots[number + 1:], 0)[0]
            proof = climb(leaves[s], i)[1] + climb(subroots, number)[1]
            out.append((r[0], leaves[s][i], subroots[number], root, H(*proof), folded, folded == root))
    return out


def compare(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    got = prove_documents(docs, F.regexp_replace("text", "B", "b")).collect()
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=order) == sorted(expected(rows, lambda t: t and t.replace("B", "b")), key=order)


def test_tree_of_many_sources(spark):
    rows = [(i, "big", "en", i, f"text {i} {'B' if i % 7 == 0 else 'é'}") for i in range(300)]
    rows += [(1000 + i, f"s{i % 17}", None, None, None if i % 3 else "") for i in range(40)]
    rows += [(2000, None, "de", 1, "B"), (2001, "alone", "de", 1, "B"), (None, "big", None, None, None), (5, "big", "en", 5, "again"), (6, "s1", "en", 6, "x\ny"), (6, "s1", "en", 6, "x\ny")]
    compare(spark, rows)


def test_small_trees(spark):
    compare(spark, [(1, "a", "en", 1, "B")])
    compare(spark, [(i, "a", "en", 1, "B") for i in range(17)])
    assert prove_documents(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []
