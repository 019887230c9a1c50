"""Corpus jobs over a folder of tables, each ``(spark, location) -> DataFrame``."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (byte_bpe, conversation_repair, decontaminate, license_scan, line_dedup, periodic_runs, quality_model,
                          quality_rules, secret_scan, simhash, token_counts, token_files, toxicity)
from shoplens.session import new_run_folder
from shoplens.sources.tables import table_path

TOKEN_LIMIT = 4096
TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def _read(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def stored_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Write the documents' token ids to token files and describe what the files hold."""
    path = f"{new_run_folder(spark, 'token_files')}/{uuid.uuid4().hex}"
    token_files.write_token_files(_read(spark, location, "documents"), path)
    stored = token_files.read_token_files(spark, path).select(
        "doc_id", "place", "n_tokens", token_files.ids_crc32("tokens").alias("ids_crc32"))
    return token_files.document_starts(stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Score every document with a quality model trained on the votes of heuristics."""
    docs = _read(spark, location, "documents")
    model = quality_model.fit_quality(docs)
    scored = docs.select("doc_id", quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("kept", F.col("score") >= GOOD_FROM)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the ids is held out of training."""
    docs = _read(spark, location, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(docs, _read(spark, location, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    counted = token_counts.count_tokens(_read(spark, location, "documents").select("doc_id", "text"))
    return (counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "token_counts.n_tokens")
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_read(spark, location, "documents"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_read(spark, location, "documents"), shingle_words=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def rule_quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it passes them."""
    judged = quality_rules.apply_rules(_read(spark, location, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")])


def encoded_and_decoded(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    return byte_bpe.encode_and_decode(_read(spark, location, "documents")).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the line runs that an earlier document or passage already has."""
    return line_dedup.remove_repeated_lines(_read(spark, location, "documents")).select("doc_id", "removed_lines", "text")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the place and the similarity."""
    return decontaminate.find_leaks(_read(spark, location, "documents"), _read(spark, location, "benchmark"))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document: how many of each base kind, and where all of them stand."""
    found = secret_scan.find_secrets(_read(spark, location, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(spans(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the strongest one, and digests of all runs and of
    the text with one period left of each."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The repair report of every conversation in ``ids``; those without turns have nothing to repair."""
    report = conversation_repair.repair_report(conversations)
    nothing = {c: 0 for c, kind in report.dtypes if kind == "bigint" and c != "conv_id"}
    return (ids.select("conv_id").distinct().join(report, "conv_id", "left")
            .fillna(nothing | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
