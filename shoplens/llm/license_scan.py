"""License notices found by an exact set-similarity join of text blocks with templates.

A block is a line of text or, as notices are often wrapped or stand inside long lines, a run of
words across line breaks. It is at most four times as long as the template, so that words far apart
make no notice. It matches a template when it holds at least a
given share of the template's distinct words. Candidates come from a join on words in one global order, rarest
first as counted over all documents: a matching pair must share a word among the first few of
each side (prefix filter), the block must have enough template words at all (length filter),
and what can still follow a shared word must suffice (positional filter). The overlap of each
candidate is then counted exactly. Only words that occur in templates take part.

Fixed phrases are found besides, with their place in the text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license wherever their words stand in a row, with the label they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening words of common license notices, with their labels.
TEMPLATES = (
    ("apache", "Apache License, Version 2.0"),
    ("mit", "MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


def _phrase(phrase: str) -> str:
    return f"(?i)(?<!{WORD}){f'{GAP}+'.join(phrase.split())}(?!{WORD})"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), f"{GAP}+"), "")


def _count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, f"{GAP}+"), "")).cast("long")


def _phrases_of(text: Column) -> list[Column]:
    """Word count, number of phrase places, first and last start, and the phrases' labels."""
    text = F.concat(F.lit(" "), F.coalesce(text, F.lit("")))  # so that no phrase stands at the very start
    starts = "|".join(f"(?:{_phrase(p)[4:]})" for p in PHRASES)
    pieces = F.split(text, f"(?i)(?={starts})")
    found = text.rlike(f"(?i){starts}")
    n_words = _count_words(text)
    labels = F.array_compact(F.array(*[F.when(text.rlike(_phrase(p)), F.lit(label)) for p, label in PHRASES.items()]))
    return [n_words.alias("n_words"),
            F.when(found, F.size(pieces) - 1).otherwise(0).cast("long").alias("n_base"),
            F.when(found, _count_words(F.get(pieces, F.lit(0)))).alias("first_word"),
            F.when(found, n_words - _count_words(F.element_at(pieces, -1))).alias("last_word"),
            F.when(found, labels).otherwise(F.array().cast("array<string>")).alias("base_labels")]


def matching_blocks(docs: DataFrame, templates=TEMPLATES, containment: float = 0.8) -> DataFrame:
    """(id, twin, label, containment) for each block of ``docs`` (id, twin, text) that holds at
    least the given share of a template's distinct words."""
    spark = docs.sparkSession
    given = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(templates)], "template int, label string, text string")
    read = given.select("template", "label", _words(F.col("text")).alias("all")).select("*", F.array_distinct("all").alias("words")).collect()
    bags = {r["template"]: (r["label"], r["words"]) for r in read}
    # Runs of twice this many words, one starting every so many, hold any stretch as long as the template.
    spans = {r["template"]: 1 << (len(r["all"]) - 1).bit_length() for r in read}
    vocabulary = sorted({w for _, words in bags.values() for w in words})
    needed = {t: math.ceil(containment * len(words) - 1e-9) for t, (_, words) in bags.items()}

    # How many documents have each template word; the result has a row per template word.
    counted = (docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), _words(F.col("text")))).alias("word"))
               .groupBy("word").count())
    seen = {r["word"]: r["count"] for r in counted.collect()}
    order = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))
    rows = []
    for template, (label, words) in bags.items():
        ranked = [w for w in order if w in set(words)]
        rows += [(w, i, template, label, ranked, needed[template], spans[template]) for i, w in enumerate(ranked[:len(ranked) - needed[template] + 1])]
    prefixes = spark.createDataFrame(rows, "word string, place int, template int, label string, words array<string>, needed int, span int")

    # A block without any template's first words matches none, so most texts end here.
    rare = sorted({r[0] for r in rows})
    held = F.col("text").rlike("(?i)(?<!{0})(?:{1})(?!{0})".format(WORD, "|".join(rare)))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit(0).alias("of_span"), _words(line).alias("held")))

    def runs(span: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("all"), F.lit(1)), F.lit(span))
        return F.transform(starts, lambda i: F.struct(F.lit(span).alias("of_span"), F.slice("all", i, 2 * span).alias("held")))

    pieces = docs.where(held).select("id", "twin", "text", _words(F.col("text")).alias("all")).select(
        "id", "twin", F.explode(F.concat(lines, *map(runs, sorted(set(spans.values()))))).alias("piece"))
    blocks = pieces.select("id", "twin", "piece.of_span", F.array_intersect(F.array(*map(F.lit, order)), F.col("piece.held")).alias("block"),
        F.size("piece.held").alias("length")).where(F.size("block") >= min(needed.values()))
    tokens = blocks.select("id", "twin", "of_span", "length", "block", F.posexplode("block").alias("at", "word"))
    size = F.size("block")
    pairs = tokens.join(prefixes, "word").where(
        F.col("of_span").isin(F.lit(0), F.col("span")) & (F.col("length") <= 2 * F.col("span")) & (size >= F.col("needed")) & (F.col("at") <= size - F.col("needed"))
        & (1 + F.least(size - F.col("at"), F.size("words") - F.col("place")) - 1 >= F.col("needed")))
    overlap = F.size(F.array_intersect("block", "words"))
    return pairs.where(overlap >= F.col("needed")).select("id", "twin", "label", (overlap / F.size("words")).alias("containment"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES,
                  containment: float = 0.8) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word`` are the
    smallest and largest start among them (words from 0; NULL without any). ``base_labels`` come
    from the phrases, ``labels`` from phrases and templates; both are distinct, sorted and joined
    by commas. ``score`` is 1 with a phrase, else the best containment of a matching template,
    else 0. NULL counts as the empty text; repeated rows each get their row.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("twin"), F.col(text_col).alias("text"))
    matched = (matching_blocks(keyed, templates, containment).groupBy("id", "twin")
               .agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
               .select(F.col("id").alias("_id"), F.col("twin").alias("_twin"), "found", "best"))
    base = keyed.select("id", "twin", *_phrases_of(F.col("text")))
    none = F.array().cast("array<string>")
    joined = base.join(matched, base["id"].eqNullSafe(matched["_id"]) & (base["twin"] == matched["_twin"]), "left")

    def text_of(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return joined.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word", text_of(F.col("base_labels")).alias("base_labels"),
        text_of(F.concat("base_labels", F.coalesce("found", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
