"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules
from larder.llm.storage import stored
from larder.llm.token_ids import Encoder


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Documents whose id is not among ``unwanted``; documents with a null id stay."""
    return docs.join(unwanted.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the word rules or hold little but their host's shared lines."""
    return _without(docs, quality_rules.judge_quality(docs).filter(~F.col("kept")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines found in ten or more documents; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_frequent_lines(docs, carry=docs.columns)
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cleaned.select([changed.get(name, F.col("carried")[name]).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).filter(~F.col("kept")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten or more consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontamination.benchmark_matches(docs, benchmark).filter(F.col("n_hit") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, each with the documents in it."""
    return packing.packed_sequences(packing.pack_documents(docs, Encoder(), capacity=1024))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
