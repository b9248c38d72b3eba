"""The text operators applied to stored tables, with production settings.

Each function takes (spark, folder), reads whole tables from the folder and
returns one row per document, piece, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rentlens.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    html_text,
    packing,
    quality,
    quality_rules,
    ranked_search,
    simhash,
    substring_dedup,
    token_alignment,
    toxicity,
    warc,
)
from rentlens.llm.common import table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the packed training windows."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    left = substring_dedup.remove_repeated_passages(table(spark, folder, "documents"), window=50)
    return left.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_removed",
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document. A quarter of the ids, chosen by
    their CRC-32, is held out: labels of these documents are never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = table(spark, folder, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(table(spark, folder, "documents"), labels)
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3, seed=42)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    found = exact_dedup.exact_duplicates(table(spark, folder, "documents"), keep="largest")
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it passes its language's limit."""
    found = quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.withColumnRenamed("id", "doc_id")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles and report what reading them back gives."""
    records = warc.read_archives(warc.write_archives(table(spark, folder, "pages")))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    found = embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.93)
    kept = (F.col("id") == F.col("component_id")).alias("kept")
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", kept)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_main_text(table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that each benchmark item's words lead to first."""
    found = ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document, with a
    digest of the groups between their shared cuts."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = token_alignment.align_tokenizers(
        table(spark, folder, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
        groups=digest,
    )
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.col("groups").alias("groups_sha256"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed quality rules for every document, and whether its words are those of trusted text."""
    found = quality_rules.quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
