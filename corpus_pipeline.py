"""From raw documents to a training mix, in five stages.

Each stage takes what the one before kept, and returns documents with the columns
they came with; the last adds the place in the training order. `run` writes every
stage to the session's shared folder before the next one starts, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.benchmark_leaks import remove_leaks
from starload.llm.compression_rules import keep_good_texts
from starload.llm.jaccard_join import join_similar
from starload.llm.secret_scan import redact_secrets
from starload.llm.source_mixing import mix_sources
from starload.llm.storage import written
from starload.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves, or compress unlike prose."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group that shares most of its five-word shingles.

    Documents without an id or without words stay; rows that share an id stay or go together.
    """
    groups = join_similar(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return remove_leaks(docs, read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take credentials out of the texts; every document stays."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order.

    Adds the column `position`, in place of one that is there already. Rows that share
    an id, or have none, share the places of one of them.
    """
    mixed = mix_sources(docs).groupBy("doc_id").agg(F.min("positions").alias("positions"))
    places = mixed.select("doc_id", F.explode("positions").alias("position")).alias("p")
    placed = docs.drop("position").alias("d").join(places, F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")))
    return placed.select("d.*", "p.position").orderBy("position", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("secrets", secrets),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
