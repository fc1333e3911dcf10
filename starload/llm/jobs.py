"""The text operators applied to a folder of `<table>.parquet` files.

Each job takes a session and the folder and gives a compact result: ids, counts and
checksums in place of whole texts. The operators themselves return texts and spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.benchmark_leaks import find_leaks
from starload.llm.compression_rules import score_quality_rules
from starload.llm.exact_copies import find_copies
from starload.llm.jaccard_join import join_similar
from starload.llm.main_text import extract_main_text
from starload.llm.quality_model import score_quality
from starload.llm.repeated_bytes import remove_repeated_bytes
from starload.llm.repeated_words import remove_repeated_words
from starload.llm.secret_scan import scan_secrets
from starload.llm.source_mixing import mix_sources
from starload.llm.url_filter import judge_urls
from starload.tables import read_table


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nearly equal sets of word shingles."""
    return join_similar(read_table(spark, folder, "documents"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep or block every page, by its URL."""
    return judge_urls(read_table(spark, folder, "pages"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that every document is good text, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def run_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def run_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document; the base matches as counts and a checksum."""
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter the training mix, in training order."""
    return mix_sources(read_table(spark, folder, "documents"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the verdict of the compression bands for every document."""
    return score_quality_rules(read_table(spark, folder, "documents"))


def run_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte passages that occur twice."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def run_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word passages that occur earlier."""
    return remove_repeated_words(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document, among those that differ in white space only."""
    return find_copies(read_table(spark, folder, "documents"))
