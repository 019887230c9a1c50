"""From raw documents to training text: filter, deduplicate, decontaminate, tokenise.

    run(spark, "s3a://corpus/2026-12")

Each stage reads what its predecessor kept and is written as Parquet before the next starts,
so a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, decontaminate, line_dedup, quality_rules, simhash
from shoplens.session import new_run_folder
from shoplens.sources.tables import table_path


def passing_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.apply_rules(docs).where("quality.kept").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; those with no text left go."""
    changed = F.col("removed_lines") > 0
    kept = line_dedup.remove_repeated_lines(docs).where(~changed | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    encoded = byte_bpe.encode_and_decode(docs)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", passing_quality_rules),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_each_near_duplicate),
    ("benchmark decontamination", without_benchmark_leaks),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
