"""License notices in documents.

Two ways find them. Short phrases that name a license are looked up word by
word. Longer notices are quoted with changes, so blocks of text are compared
with templates as sets of words: a block meets a template when it has enough of
its words. Only texts that have so many of them anywhere are cut into blocks. Of
the words of a template, in order of their frequency in these texts, one of the
rarest few must be in such a block, which leaves very few blocks to compare.
Where two licenses differ by a word or two, these words decide. Everything is
done by Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import materialize

#: Phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The words by which licenses are granted, and their labels.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license": "apache-2",
    "licensed under the apache license version 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "licensed under the gnu general public license version 3": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation": "lgpl",
    "licensed under the gnu lesser general public license version 3": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution noncommercial international license": "cc-by-nc",
    "licensed under a creative commons attribution international license": "cc-by",
}
#: Share of a template's words that a block must have.
MIN_CONTAINMENT = 0.8
#: A notice is looked for in every run of this many words, wherever lines break.
BLOCK_WORDS = 64

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, each between two single spaces."""
    return F.regexp_replace(F.lower(F.concat(F.lit(" "), text, F.lit(" "))), _BETWEEN, " ")


def _has_share(found: Column, words: str, share: float = 1.0) -> Column:
    """Whether ``found`` has at least ``share`` of the distinct ``words``."""
    distinct = sorted(set(words.split()))
    return F.size(F.array_intersect(F.array(*[F.lit(w) for w in distinct]), found)) >= ceil(share * len(distinct))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _phrase_columns(words: Column) -> dict[str, Column]:
    """All places of the phrases, and the numbers of their first and last words' places."""
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        inside = F.contains(words, F.lit(f" {phrase} "))
        # The space behind a phrase may begin the next one.
        counts.append(F.when(inside, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(inside, _spaces(F.substring_index(words, f" {phrase} ", 1))))
        lasts.append(F.when(inside, _spaces(words) - _spaces(F.substring_index(words, f" {phrase} ", -1)) - phrase.count(" ") - 2))
        labels.append(F.when(inside, F.lit(label)))
    return {"n_base": sum(counts).cast("long"), "first_word": F.least(*firsts), "last_word": F.greatest(*lasts),
            "base": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))}


def telling_words(template: str, threshold: float = MIN_CONTAINMENT) -> tuple[list[str], list[str]]:
    """Words that tell ``template`` from similar ones with other labels: those
    that must be in a block, and those that must not."""
    own, needed, barred = set(template.split()), set(), set()
    for other, label in TEMPLATES.items():
        words = set(other.split())
        if label != TEMPLATES[template] and len(own & words) >= threshold * min(len(own), len(words)):
            needed |= own - words
            barred |= words - own
    return sorted(needed), sorted(barred)


def template_prefixes(words: DataFrame, threshold: float = MIN_CONTAINMENT) -> list[tuple[int, str, list[str], list[str]]]:
    """For each template its number, label, distinct words and prefix.

    ``words`` has the spaced words of the texts to search. The prefix holds the
    rarest words; a block without any of them
    lacks too many words to reach the threshold. Only counts of the templates'
    own words reach the driver.
    """
    vocabulary = sorted({w for t in TEMPLATES for w in t.split()})
    seen = F.array_intersect(F.split("words", " "), F.array(*[F.lit(w) for w in vocabulary]))
    counts = {r.word: r["count"] for r in words.select(F.explode(seen).alias("word")).groupBy("word").count().collect()}
    out = []
    for number, (template, label) in enumerate(TEMPLATES.items()):
        order = sorted(set(template.split()), key=lambda w: (counts.get(w, 0), w))
        spare = len(order) - ceil(threshold * len(order))
        out.append((number, label, order, order[:spare + 1]))
    return out


def find_notices(texts: DataFrame, templates: list[tuple[int, str, list[str], list[str]]], threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id``, ``label`` and ``containment`` of the blocks that meet a template.

    ``texts`` has the spaced words of whole texts (``doc_id``, ``words``). They
    are cut into stretches that hold every block between them; only in
    stretches with enough of a template's words are all blocks compared.
    """
    telling = [telling_words(t, threshold) for t in TEMPLATES]
    rows = [(number, label, order, word, *telling[number]) for number, label, order, prefix in templates for word in prefix]
    prefixes = texts.sparkSession.createDataFrame(
        rows, "template int, label string, order array<string>, word string, must array<string>, must_not array<string>")
    step = BLOCK_WORDS // 2
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - BLOCK_WORDS, F.lit(1)), F.lit(step))
    stretches = (texts.select("doc_id", F.split(F.btrim("words"), " ").alias("all"))
                 .select("doc_id", F.explode(F.transform(starts, lambda s: F.slice("all", s, BLOCK_WORDS + step))).alias("stretch")))
    needed = F.ceil(F.lit(threshold) * F.size("order"))
    rare = F.array(*[F.lit(w) for w in sorted({r[3] for r in rows})])
    candidates = (stretches.withColumn("word", F.explode(F.array_intersect("stretch", rare)))
                  .join(F.broadcast(prefixes), "word")  # a few rows for each template
                  .filter(F.size("stretch") >= needed)  # length filter
                  .filter(F.size(F.array_intersect("order", "stretch")) >= needed))

    def common(start: Column) -> Column:
        block = F.slice("stretch", start, BLOCK_WORDS)
        is_it = (F.size(F.array_except("must", block)) == 0) & ~F.arrays_overlap("must_not", block)
        return F.when(is_it, F.size(F.array_intersect("order", block))).otherwise(0)

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size("stretch") - BLOCK_WORDS + 1, F.lit(1))), common)
    share = F.array_max(blocks) / F.size("order")
    return candidates.select("doc_id", "label", share.alias("containment")).filter(F.col("containment") >= threshold)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licenses that each document names or grants.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (where the first and the last of them
    begin, in words from 0; null without any), ``base_labels``, ``labels`` (with
    those of the templates) and ``score``: 1 for a phrase, else the largest
    share of a template's words found. A null text counts as empty. Rows with
    equal ids share the labels of the templates.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), spaced_words(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    texts = texts.withColumn("all", F.split("words", " "))  # with an empty word at either end
    vocabulary = sorted({w for t in (*PHRASES, *TEMPLATES) for w in t.split()})
    known = F.array_intersect("all", F.array(*[F.lit(w) for w in vocabulary]))
    texts = texts.select("doc_id", "words", (F.size("all") - 2).cast("long").alias("n_words"), known.alias("known"))
    may_name = reduce(or_, [_has_share(F.col("known"), p) for p in PHRASES])
    may_grant = reduce(or_, [_has_share(F.col("known"), t, MIN_CONTAINMENT) for t in TEMPLATES])
    texts = texts.select("doc_id", "n_words", F.when(may_name, F.col("words")).otherwise("").alias("naming"), F.when(may_grant, F.col("words")).alias("words"))
    scanned = materialize(texts.select("doc_id", "n_words", *[c.alias(n) for n, c in _phrase_columns(F.col("naming")).items()], "words"))
    granting = scanned.filter("words is not null").select("doc_id", "words")
    found = (find_notices(granting, template_prefixes(granting))
             .groupBy("doc_id").agg(F.collect_set("label").alias("granted"), F.max("containment").alias("containment"))
             .withColumnRenamed("doc_id", "_id"))
    labels = F.array_sort(F.array_union("base", F.coalesce("granted", F.array().cast("array<string>"))))
    return (scanned.drop("words").join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
                    F.array_join(labels, ",").alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or grants."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
