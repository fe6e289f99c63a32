"""Jobs over the documents table of a data folder; each takes (spark, data folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.llm.collocations import collocations
from episcope.llm.credentials import credentials, listed
from episcope.llm.decontamination import benchmark_leaks
from episcope.llm.language_model import language_model_scores
from episcope.llm.line_dedup import line_dedup
from episcope.llm.near_duplicates import near_duplicates
from episcope.llm.packing import pack
from episcope.llm.quality_model import quality_scores
from episcope.llm.quality_rules import quality_rules
from episcope.llm.source_divergence import source_divergence
from episcope.llm.text import read_table
from episcope.llm.token_counts import token_counts
from episcope.llm.toxicity import toxicity_scores
from episcope.llm.word_codec import decode, encode


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_share"]
    return quality_rules(read_table(spark, data_dir, "documents")).select("doc_id", *measures)


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the strong matches, and the spans of all matches."""
    found = credentials(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.concat("base_spans", "linked_spans")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one holds."""
    return line_dedup(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "removed_lines")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned toxicity score of every document."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus."""
    return language_model_scores(read_table(spark, data_dir, "documents"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items: one row for each document and item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary is from that of the other sources of its language, and its marking terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(read_table(spark, data_dir, "documents"))


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word-level tokens of every document, with digests of their ids and of the text that these decode to."""
    found = decode(encode(read_table(spark, data_dir, "documents")))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
