"""Each operator applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds the parquet
tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    co_training,
    decontamination,
    fingerprints,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    quality_rules,
    token_alignment,
    token_counts,
    training_order,
    url_filter,
)
from larder.llm.token_ids import Encoder, PieceEncoder

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
# Personal data that is replaced before training: e-mail addresses and international phone numbers.
# The name in an address has at most 64 characters, which also keeps the search fast in long unbroken text.
PERSONAL_DATA = (
    (r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "<email>"),
    (r"\+[0-9][0-9 ().-]{6,}[0-9]", "<phone>"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents")).drop("depleted")


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, lines dropped as frequent, and the digest of the text that stays."""
    cleaned = line_dedup.drop_frequent_lines(table(spark, data_dir, "documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in verbatim benchmark passages, and the items they come from."""
    found = decontamination.benchmark_matches(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10
    )
    items = F.array_sort(F.array_distinct("spans.item_id"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, with the one document of each group that is kept."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of documents whose fingerprints differ in at most two bits."""
    return fingerprints.fingerprint_groups(table(spark, data_dir, "documents"), radius=2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 1024 tokens: one row per piece."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), Encoder(), capacity=1024, keep_ids=False)
    return packing.with_offsets(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order, in shards of 1024 sequences."""
    return training_order.training_shards(table(spark, data_dir, "documents"), Encoder())


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its e-mail addresses and phone numbers are replaced."""
    docs = token_counts.with_replacements(table(spark, data_dir, "documents"), PERSONAL_DATA)
    return token_counts.count_tokens_after_edits(docs, Encoder())


def aligned_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document align."""
    aligned = token_alignment.align_tokens(table(spark, data_dir, "documents"), Encoder(), PieceEncoder())
    return aligned.drop("n_overlaps")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality and not toxic, and whether it is kept."""
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good")
    labels = table(spark, data_dir, "labels").select("doc_id", good)
    return co_training.score_quality(table(spark, data_dir, "documents"), labels)


def document_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model trained on all documents predicts each document's words from their neighbours."""
    docs = table(spark, data_dir, "documents")
    return language_model.pseudo_likelihood(docs, language_model.train(docs))
