"""Corpus operators against the tokenizer libraries, brute-force versions and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from shoplens.llm import (byte_bpe, decontaminate, license_scan, line_dedup, quality_model, quality_rules, simhash,
                          token_counts, token_files, toxicity)
from shoplens.llm.token_counts import _counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = "the river of stone and light was old in a valley where people made bread for every winter morning".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(3, 8))) for _ in range(words))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "Hello, world!", "the the the the the", "x" * 3000, "=" * 700, "日本語 текст é🎉",
             "<|endoftext|> <s> </s>", "tab\tand\r\nbreaks ", "it's 1234 dogs'll", prose(1, 3000), "control\x1ccharacters\x1f are\x85no\u3000space"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, "s", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, 1)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_every_operator_takes_an_empty_table(spark, empty, tmp_path):
    token_files.write_token_files(empty, f"{tmp_path}/tokens")
    stored = token_files.document_starts(token_files.read_token_files(spark, f"{tmp_path}/tokens"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    toxic = toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(empty, labels))
    good = quality_model.quality_score(F.col("text"), quality_model.fit_quality(empty))
    benchmark = spark.createDataFrame([(1, prose(3, 20))], "item_id long, text string")
    for result in (stored, empty.select(toxic), empty.select(good), token_counts.count_tokens(empty), license_scan.scan_licenses(empty),
                   simhash.near_duplicate_groups(empty), quality_rules.apply_rules(empty), byte_bpe.encode_and_decode(empty),
                   line_dedup.remove_repeated_lines(empty), decontaminate.find_leaks(empty, benchmark)):
        assert result.count() == 0


def test_token_files_match_the_library_and_keep_order(spark, odd, tmp_path):
    token_files.write_token_files(odd, f"{tmp_path}/tokens")
    stored = token_files.document_starts(token_files.read_token_files(spark, f"{tmp_path}/tokens")).withColumn(
        "crc", token_files.ids_crc32("tokens")).orderBy("place").collect()
    library = tokenizers.Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    assert [r["doc_id"] for r in stored] == sorted([None, *range(len(ODD_TEXTS)), 5], key=lambda i: -1 if i is None else i)
    start = 0
    for row in stored:
        text = "no id" if row["doc_id"] is None else ODD_TEXTS[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert (row["tokens"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_prefix_counts_match_encoding_each_prefix(odd):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    for row in token_counts.count_tokens(odd).collect():
        text = row["text"] or ""
        counts = _counts(row["token_counts"]["steps"])
        assert len(counts) == len(text) and row["token_counts"]["n_tokens"] == len(library.encode(text))
        for end in {len(text), len(text) // 2, len(text) // 3, min(len(text), 7)} - {0}:
            assert counts[end - 1] == len(library.encode(text[:end]))


def test_longest_prefix_within_a_budget(spark):
    text = prose(4, 50)
    counts = token_counts.count_tokens(spark.createDataFrame([(text,)], "text string"))
    row = counts.select("token_counts.steps", token_counts.longest_prefix(F.col("token_counts"), 20).alias("cut"),
                        token_counts.tokens_at(F.col("token_counts"), 30).alias("n")).first()
    assert row["cut"] == max(i + 1 for i, n in enumerate(_counts(row["steps"])) if n <= 20)
    assert row["n"] == _counts(row["steps"])[29]


def test_byte_bpe_matches_the_library_and_round_trips(odd):
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_and_decode(odd.where("doc_id IS NOT NULL")).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_byte_bpe_hands_results_over_in_small_groups(monkeypatch):
    monkeypatch.setattr(byte_bpe, "TEXT_AT_ONCE", 100)
    texts = [prose(i, 12) for i in range(5)] + [None]
    given = pa.RecordBatch.from_pydict({"key": list(range(6)), "text": texts})
    coded = list(byte_bpe._coded(iter([given]), f"{FOLDER}/byte_bpe_50k.tiktoken"))
    assert len(coded) > 1 and all(sum(map(len, b["decoded"].to_pylist())) <= 100 for b in coded)
    assert [(r["key"], r["decoded"].decode()) for b in coded for r in b.to_pylist()] == [(i, t or "") for i, t in enumerate(texts)]


def test_near_duplicates_match_comparing_all_pairs(spark, odd):
    draw = random.Random(5)
    texts = [prose(i, 60) for i in range(40)]
    for i in range(160):  # near copies with one word changed
        words = texts[i % 8].split()
        words[draw.randrange(60)] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(100 + i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).unionByName(odd)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {r["doc_id"]: r["doc_id"] for r in rows if r["doc_id"] is not None}
    linked = [(a["doc_id"], b["doc_id"]) for a in rows for b in rows if None not in (a["doc_id"], b["doc_id"])
              and ((a["fingerprint"] ^ b["fingerprint"]) & (2 ** 64 - 1)).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    assert {r["doc_id"]: r["component_id"] for r in rows} == group | {None: None}
    kept = [r["doc_id"] for r in simhash.keep_one_of_each_group(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(group.values())) and kept.count(None) == 1


def test_quality_counts_match_plain_python(odd):
    for row in quality_rules.apply_rules(odd.withColumn("words", F.lit("clash"))).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        found = row["quality"]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"], found["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert found["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_license_phrases_and_templates(spark):
    notice = "Permission is hereby granted, free of charge, to any person getting a copy of this software"
    texts = {1: "All rights RESERVED. cc-by", 2: f"intro\n{notice}\nend", 3: "accc by all rights", 4: None, 5: "the gnu general, public license"}
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)).collect()}
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"], rows[1]["base_labels"]) == (2, 0, 3, "cc-by,reserved")
    assert (rows[2]["n_base"], rows[2]["labels"]) == (0, "mit") and 0.8 <= rows[2]["score"] < 1
    assert (rows[3]["n_base"], rows[3]["labels"], rows[3]["score"], rows[4]["n_words"]) == (0, "", 0.0, 0)
    assert (rows[5]["first_word"], rows[5]["base_labels"]) == (2, "gpl")


def test_license_notices_wrapped_over_lines(spark):
    texts = ["# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
             "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software", f"MIT {prose(1, 9)}\n{prose(2, 9)} license"]
    docs = spark.createDataFrame([(i, f"{prose(i, 45)}\n{t}", None, None, None) for i, t in enumerate(texts)], SCHEMA)
    rows = license_scan.scan_licenses(docs).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in rows] == [("bsd", 1.0), ("mit", 1.0), ("", 0.0)]


def test_license_words_far_apart_in_one_line_are_no_notice(spark):
    texts = [f"Mit {prose(1, 300)} license", f"{prose(2, 200)} under the MIT License {prose(3, 200)}"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    rows = license_scan.scan_licenses(docs).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in rows] == [("", 0.0), ("mit", 1.0)]


def test_repeated_passages_are_deleted_from_later_documents(spark, odd):
    passage = " ".join(f"{prose(50 + i, 9).capitalize()}." for i in range(7))
    docs = spark.createDataFrame([(100 + i, f"{prose(i, 30)}. {passage} {prose(900 + i, 30)}", None, None, None) for i in range(5)], SCHEMA)
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs.unionByName(odd)).collect()}
    assert passage in rows[100]["text"] and rows[100]["removed_lines"] == 0
    for i in range(1, 5):
        assert passage.split(". ")[3] not in rows[100 + i]["text"] and prose(i, 30) in rows[100 + i]["text"]
    assert all(rows[i]["text"] == t for i, t in enumerate(ODD_TEXTS))


def without_repeats(spark, texts):
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    return [r["text"] for r in line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()]


def test_a_repeated_long_line_is_deleted_without_its_neighbours(spark):
    line = f"{prose(31, 60)}.\n"
    texts = [f"{prose(i, 12)}.\n{line}{prose(40 + i, 12)}." for i in range(3)]
    assert without_repeats(spark, texts) == [texts[0], *(t.replace(line, "") for t in texts[1:])]


def test_a_repeated_passage_inside_a_longer_line_is_deleted(spark):
    passage = prose(32, 120)
    texts = [f"{prose(i, 40)} {passage} {prose(40 + i, 40)}" for i in range(3)]
    first, *later = without_repeats(spark, texts)
    assert first == texts[0]
    for i, text in enumerate(later, 1):
        assert " ".join(passage.split()[50:70]) not in text and prose(i, 38)[:150] in text


def test_repeated_very_short_lines_are_deleted_as_a_run(spark):
    menu = "".join(f"{a}{b}\n" for a in "abcde" for b in "xyz")
    texts = [f"{prose(i, 12)}.\n{menu}{prose(40 + i, 12)}." for i in range(2)] + ["ax\nay\naz\n"]
    assert without_repeats(spark, texts) == [texts[0], texts[1].replace(menu, ""), texts[2]]


def test_lines_are_equal_whatever_white_space_ends_them(spark):
    line = f"{prose(33, 14)}."
    texts = [f"{line}\r\n{prose(1, 12)}.", f"{prose(2, 12)}.\n{line}", f"{prose(3, 12)}.\n{line} {prose(4, 12)}."]
    assert without_repeats(spark, texts) == [texts[0], texts[1].replace(line, ""), texts[2].replace(f"{line} ", "")]


def test_leaks_are_found_also_when_slightly_changed(spark, odd):
    items = [(i, prose(70 + i, 15 + i)) for i in range(40)] + [(98, None), (99, "two words")]
    changed = items[30][1].split()
    changed[-2] = "other"
    docs = spark.createDataFrame([(100, f"{prose(1, 200)} {items[3][1].upper()} {prose(2, 50)}", None, None, None),
                                  (101, f"{prose(3, 80)} {' '.join(changed)}", None, None, None), (102, prose(4, 500), None, None, None)], SCHEMA)
    found = decontaminate.find_leaks(docs.unionByName(odd), spark.createDataFrame(items, "item_id long, text string"))
    rows = {(r["doc_id"], r["item_id"]): r for r in found.collect()}
    assert set(rows) == {(100, 3), (101, 30)}
    assert (rows[100, 3]["first_word"], rows[100, 3]["last_word"], rows[100, 3]["similarity"]) == (200, 217, 1.0)


def test_toxicity_on_held_out_texts(spark):
    def text(i: int) -> str:  # the marked words stand in for abuse
        return " ".join(prose(i, 40).split() + (["zworkel", "blagfust"] if i % 2 else []))

    docs = spark.createDataFrame([(i, text(i), None, None, None) for i in range(900)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = docs.where("doc_id >= 800").select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in rows]) > 0.95


def test_quality_model_learns_from_votes(spark):
    def text(i: int) -> str:
        words = [w for seed in range(i, i + 6) for w in random.Random(seed).sample(WORDS, 9) + [prose(seed, 1)] * 1 + prose(seed, 9).split()]
        return " ".join(words) if i % 4 else " ".join(w + "$$%" for w in words)

    docs = spark.createDataFrame([(i, text(i), None, None, None) for i in range(400)], SCHEMA)
    model = quality_model.fit_quality(docs)
    rows = docs.select("doc_id", quality_model.quality_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["doc_id"] % 4) for r in rows]) > 0.95


def test_texts_that_share_an_id_are_both_kept(spark):
    texts = [prose(21, 60), prose(22, 60), prose(21, 60)]
    docs = spark.createDataFrame([(7, texts[0], 1), (7, texts[1], 2), (8, texts[2], 3), (7, texts[0], 1)], "doc_id long, text string, key int")
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert sorted((r["doc_id"], r["text"], r["key"]) for r in kept) == sorted([(7, texts[0], 1), (7, texts[1], 2)])


def test_leaks_do_not_depend_on_how_items_are_dealt(spark, monkeypatch):
    items = [prose(100 + i, 30) for i in range(12)]
    changed = [" ".join("other" if j == 3 * i else w for j, w in enumerate(t.split())) for i, t in enumerate(items[:9])]
    docs = spark.createDataFrame(list(enumerate([*changed, items[9], prose(5, 50)])), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def leaks():
        return sorted((r["doc_id"], r["item_id"], round(r["similarity"], 9)) for r in decontaminate.find_leaks(docs, benchmark).collect())

    at_once = leaks()
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 3)
    assert leaks() == at_once and (9, 9, 1.0) in at_once


def test_runs_are_selected_without_moving_texts(odd):
    runs = line_dedup.selected_runs(odd.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("twin"), "text"))
    assert "Exchange" not in runs._jdf.queryExecution().executedPlan().toString()


def test_shared_passages_are_deleted_from_later_documents(spark):
    """No document keeps 50 words in a row that an earlier one has, whatever surrounds them."""
    draw = random.Random(31)

    def sentences(seed: int, count: int) -> list[str]:
        return [prose(seed * 1000 + i, draw.randint(2, 20)).capitalize() + draw.choice([". ", ".\n", ", ", "! "]) for i in range(count)]

    passages = [sentences(i, 14) for i in range(5)]
    texts = ["".join(sentences(50 + i, 6) + passages[i % 5] + sentences(90 + i, 6)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, _id int, lines int")
    kept = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen: set[str] = set()
    repeats = 0
    for i in range(len(texts)):
        words = kept[i]["text"].split()
        own = {" ".join(words[j:j + 50]) for j in range(len(words) - 49)}
        repeats += not own.isdisjoint(seen)
        seen |= own
    assert repeats == 0
    assert all(kept[i]["text"] == texts[i] and kept[i]["removed_lines"] == 0 for i in range(5))
    own_words = [len(t.split()) - len("".join(passages[i % 5]).split()) for i, t in enumerate(texts)]
    assert all(len(kept[i]["text"].split()) >= 0.95 * own_words[i] for i in range(5, 40))
