"""Prepare a folder's documents for training: from raw texts to token ids.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept.  Between
stages the documents are written to the cluster's shared folder and read again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm import benchmark_overlap, byte_bpe, language_profiles, personal_data, similar_documents
from sellstar.llm.links import keep, without

#: Rows and bytes that go to a Python worker at once.  Both sides of the exchange hold a batch several times
#: over, and an executor's workers all do so, so Spark's defaults take a large part of its memory.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500",
                "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage whose rows go to Python in small batches; the session keeps the setting."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        for setting, limit in BATCH_LIMITS.items():
            spark.conf.set(setting, limit)
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts in no known language go."""
    known = language_profiles.identify(docs, language_profiles.learn(docs))
    return (known.where(known.lang_pred != language_profiles.UNKNOWN)
            .where(known.lang_score >= language_profiles.LEAST_SCORE)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


@in_small_batches
def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = similar_documents.group_similar(docs)
    return without(docs, keep(groups.where("doc_id <> component_id").select("doc_id"), "similar"))


@in_small_batches
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    hits = benchmark_overlap.overlap(docs, benchmark).where("n_hit > 0")
    return without(docs, keep(hits.select("doc_id"), "benchmark-hits"))


@in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = personal_data.redact(docs, personal_data.learn(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document; ``byte_bpe.decode`` gives the text again."""
    return byte_bpe.encode(docs, byte_bpe.rank_path()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", identify_language),
    ("similar documents", drop_similar),
    ("benchmark passages", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
