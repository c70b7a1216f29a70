"""Turn raw documents into token ids: filter, remove duplicates, decontaminate, encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with the
columns of the ``documents`` table; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallow.llm.decontaminate import drop_contaminated
from tallow.llm.ngram_join import similar_documents
from tallow.llm.passages import cut_repeated_passages
from tallow.llm.pieces import encode_documents
from tallow.llm.quality import keep_good_documents
from tallow.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines."""
    return keep_good_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of similar ones."""
    classes = similar_documents(docs).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(classes.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long passages of earlier ones; those with nothing left go."""
    cut = cut_repeated_passages(docs)
    return cut.filter("n_removed = 0 or n_removed < n_words").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document, with an end id."""
    return encode_documents(docs).select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
