"""From raw documents to deduplicated, decontaminated and tokenised training text.

``run(spark, tables_root)`` applies the stages in order. Each stage's result is written as Parquet to the session's
shared folder and read back, so a stage starts from stored rows and a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_rules
from tagmart.llm.jobs import VOCABULARY
from tagmart.llm.work import stored_compressed
from tagmart.sources.tables import new_run_folder, read_table


def reject_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule of the current policy."""
    return quality_rules.build_ledger(docs, column="_ledger").where(quality_rules.passes("v1", "_ledger")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that occurred before; one whose lines all did keeps its row with an empty text."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else cleaned


def keep_one_per_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its token ids, their number, and whether decoding them gives the text back."""
    model = byte_bpe.build_model(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    # Stored before they are decoded, so a task needs one Python worker at a time and not two.
    encoded = stored_compressed(docs.withColumn("token_ids", byte_bpe.encode_text(F.col("text"), model)), "token-ids")
    decoded = byte_bpe.decode_ids(F.col("token_ids"), model)
    return encoded.withColumn("n_tokens", F.size("token_ids")).withColumn("restored", decoded == F.coalesce("text", F.lit("")).cast("binary"))


STAGES = [
    ("quality rules", reject_by_rules),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_per_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the stored result of the last."""
    folder, docs = new_run_folder(spark, "corpus"), read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
