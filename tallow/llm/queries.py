"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallow.llm.chat import format_conversations, read_conversations
from tallow.llm.decontaminate import find_test_items
from tallow.llm.language_model import score_documents
from tallow.llm.ngram_join import similar_documents
from tallow.llm.passages import cut_repeated_passages
from tallow.llm.phrases import collocations
from tallow.llm.pieces import encode_documents
from tallow.llm.quality import quality_report
from tallow.llm.sharding import assign_shards
from tallow.llm.token_files import read_token_files, write_token_files
from tallow.llm.url_rules import judge_urls, rule_table
from tallow.session import scratch_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest doc_id it is linked to by similar word 5-grams."""
    return similar_documents(_documents(spark, tables_dir).select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier ones."""
    cut = cut_repeated_passages(_documents(spark, tables_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality_report(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size."""
    placed = assign_shards(_documents(spark, tables_dir), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


#: Verdict, host and path of the rules for crawled pages.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    coded = encode_documents(_documents(spark, tables_dir).select("doc_id", "text"), decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and list them as read back."""
    path = scratch_path(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(_documents(spark, tables_dir), path, vocabulary, end_id=2)
    return read_token_files(spark, path).drop("ids")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that stand in each document."""
    return find_test_items(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of all of them."""
    return score_documents(_documents(spark, tables_dir))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and digest what can be read back from the result."""
    formatted = format_conversations(conversations, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_conversations(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_documents(spark, tables_dir))
