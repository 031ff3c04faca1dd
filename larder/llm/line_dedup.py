"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.llm.text import bound, line_hash, lines_of


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Drop every line found in at least ``min_documents`` documents, from all documents.

    Lines are compared without surrounding spaces and with A-Z in lower case.
    Each line becomes a hash with its position; documents are counted per hash;
    the positions of frequent lines go back to their documents, which are put
    together again from the positions that stay.

    Returns ``id_column``, ``text`` (what stays), ``n_lines``, ``n_dropped`` and
    the columns named in ``carry`` as one struct ``carried``; one row per input
    row. Other columns of the input are ignored, whatever their names. Each input row counts as one document, repeated rows and null
    ids included. Lines of spaces only always stay. Null or empty text is one
    empty line and stays as it is; a document that loses all lines gets ''.
    """
    source = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("text_hash"),
        *[F.struct(*carry).alias("carried")] * bool(carry),
    )
    # The hashes are a small part of the text and are read twice, so they are stored once.
    hashed = stored(
        source.select("id", "text_hash", F.transform(lines_of(F.col("text")), line_hash).alias("lines")), "line_hashes"
    )
    frequent = (
        hashed.select(F.explode(F.array_distinct("lines")).alias("line"))
        .filter(F.col("line").isNotNull())
        .groupBy("line")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("line")
    )
    dropped = (
        hashed.select("id", "text_hash", F.posexplode("lines").alias("position", "line"))
        .filter(F.col("line").isNotNull())
        .join(frequent, "line")
        .groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    marked = source.join(dropped.hint("shuffle_hash"), same, "left")
    n_lines = F.size(lines_of(F.col("text")))

    def reassemble(lines):
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(staying, lambda i: F.get(lines, i)), "\n")

    return marked.select(
        F.col("id").alias(id_column),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(bound(lines_of(F.col("text")), reassemble))
        .alias("text"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        *["carried"] * bool(carry),
    )
