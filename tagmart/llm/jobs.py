"""The text operators applied to whole tables.

Each job is a function of ``(spark, tables_root)`` reading ``<tables_root>/<table>.parquet`` for ``documents``, ``pages``,
``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm import (byte_bpe, decontamination, fill_in_middle, line_dedup, main_text, near_duplicates, packing, quality_model,
                         quality_rules, shared_passages, sharding, token_alignment, toxicity)
from tagmart.llm.labelled import held_out
from tagmart.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The tokenizer that sequences are packed with, and the id that ends a document there.
PACKED_TOKENIZER, END_OF_DOCUMENT = "word_bpe_49k.json", 1
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near duplicates (its own if it has none)."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the bytes decoded from them.

    ``tokenizer_dir`` holds the vocabulary (default: the environment's ``TOKENIZER_DIR``). Null texts have no tokens.
    """
    model = byte_bpe.build_model(byte_bpe.read_ranks(_tokenizer_file(VOCABULARY, tokenizer_dir)))
    ids = read_table(spark, root, "documents").select("doc_id", byte_bpe.encode_text(F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """A reproducible shuffle of all documents into shards whose row counts differ by one at most."""
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shard_rows(rows, shards, ["doc_id", "size", "text_crc32"]).withColumn("grown_shard", F.lit(None).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    scorer = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"))
    scores = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.score_toxicity(F.col("text"), scorer).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page, without navigation, adverts, forms, scripts and reader comments."""
    pages = read_table(spark, root, "pages")
    text = main_text.main_text(F.col("html"), main_text.fit_costs(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def passages_in_common(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words and more that documents share, with their places in both."""
    return shared_passages.find_passages(read_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that occur, exactly or nearly, earlier in the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, removed="n_removed")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    model = quality_model.fit_quality(docs, read_table(spark, root, "labels"))
    scores = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_model.score_quality(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item, the edits and the passage."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def rule_based_quality(spark: SparkSession, root: str, policy: str = "v1") -> DataFrame:
    """Every document's measures, its failed rules as bits, and whether the policy keeps it."""
    ledger = quality_rules.build_ledger(read_table(spark, root, "documents"))
    measures = [F.col(f"ledger.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    base = quality_rules.passes("base")
    return ledger.select("doc_id", *measures, (~base).alias("base_failed"), (base & quality_rules.passes(policy)).alias("kept"),
                         F.col("ledger.failed").alias("failed_rules"))


def fill_in_middle_texts(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it.

    All draws come from the seed and the document's id, so a rerun cuts every text in the same places.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    docs = read_table(spark, root, "documents").select("doc_id", "text", fill_in_middle.choose_form(F.col("text"), *draws[2:]).alias("form"),
                                                       fill_in_middle.cut_units(F.col("text"), *draws[:2]).alias("cuts"))
    made = docs.select("*", fill_in_middle.fill_in_middle(F.col("text"), F.col("cuts"), F.col("form")).alias("made"))
    return made.select(
        "doc_id",
        F.col("cuts.n_units").alias("n"),
        "form",
        F.length("made.prefix").cast("long").alias("prefix_chars"),
        F.length("made.middle").cast("long").alias("middle_chars"),
        F.sha2(F.col("made.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore_text(F.col("made.output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str, capacity: int = packing.CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, in pieces of at most ``capacity``, and their places in as few sequences as possible."""
    with open(_tokenizer_file(PACKED_TOKENIZER, tokenizer_dir), encoding="utf-8") as file:
        return packing.pack_documents(read_table(spark, root, "documents"), file.read(), END_OF_DOCUMENT, capacity)


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document, and how usual its pairs of tokens are.

    ``groups_sha256`` is the digest of the aligned ids, empty where a text has none.
    """
    first, second = (_tokenizer_file(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    with open(first, encoding="utf-8") as one, open(second, "rb") as two:
        aligned = token_alignment.align_documents(
            read_table(spark, root, "documents"), one.read(), two.read(), keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))
        )
    return aligned.withColumnRenamed("groups", "groups_sha256")
