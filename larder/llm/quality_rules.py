"""Quality rules over words, repetition and the lines that a host's documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.llm.text import SPACES, bound, lines_of

WINDOW = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")


def _line_hash(line: Column) -> Column:
    key = F.lower(F.btrim(line, F.lit(SPACES)))
    return F.when(key != "", F.xxhash64(key))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the sorted ``starts``."""
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        nothing,
        lambda done, start: F.struct(
            (done["words"] + start + WINDOW - F.greatest(start, done["end"])).alias("words"),
            (start + WINDOW).alias("end"),
        ),
        lambda done: done["words"],
    )


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of twice the span: each entry combined with the one ``step`` places on."""
    return bound(
        hashes,
        lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - step),
            F.slice(h, step + 1, F.size(h) - step),
            lambda first, second: F.xxhash64(first, second),
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words occurring at least twice in the text."""

    def repeated_starts(ordered):
        def same(entry, i):
            return F.coalesce(F.get(ordered, i)["hash"] == entry["hash"], F.lit(False))

        twice = F.filter(ordered, lambda entry, i: same(entry, i - 1) | same(entry, i + 1))
        return F.array_sort(F.transform(twice, lambda entry: entry["start"]))

    def count(found):
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            _covered(bound(ordered, repeated_starts))
        )

    def count_from_halves(halves):
        # A repeated window repeats all the half windows inside it.
        repeats = F.size(halves) - F.size(F.array_distinct(halves))
        return F.when(repeats <= WINDOW // 2, F.lit(0)).otherwise(bound(_joined(halves, WINDOW // 2), count))

    halves = _joined(_joined(F.transform(words, lambda word: F.xxhash64(word)), 1), 2)
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(bound(halves, count_from_halves))


def word_rules(text: Column) -> Column:
    """Word, symbol and repetition counts of a text, as one struct."""
    filled = F.filter(lines_of(text), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    repeated_lines = bound(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return bound(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def _shared_chars(found: DataFrame, min_documents: int) -> DataFrame:
    """Characters of each document that lie in lines that its host's documents share."""
    lines = (
        found.select("id", "host", "text_hash", F.posexplode("lines").alias("position", "entry"))
        .select("id", "host", "text_hash", "position", "entry.line", "entry.chars")
        .filter(F.col("line").isNotNull())
    )
    repeated = (
        lines.select("host", "line", "text_hash")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select(F.col("host").alias("shared_host"), F.col("line").alias("shared_line"))
    )
    matches = F.col("host").eqNullSafe(F.col("shared_host")) & (F.col("line") == F.col("shared_line"))
    shared = lines.join(repeated, matches).select("id", "text_hash", "position", "chars").distinct()
    return shared.groupBy(F.col("id").alias("shared_id"), F.col("text_hash").alias("shared_hash")).agg(
        F.sum("chars").alias("shared_chars")
    )


def judge_quality(
    docs: DataFrame,
    min_documents: int = 10,
    min_remaining_share: float = 0.2,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Word rules for each document, and a verdict on what its host's shared lines leave of it.

    A document fails the word rules (``base_failed``) with under 20 words, or
    with over 30% of its words in repeated windows of eight.

    A line is shared when at least ``min_documents`` documents of the host
    contain it (in lower case, without surrounding spaces), however large the
    host is. Documents with the same text count once, so copying a document
    does not condemn its lines. Without these lines a document is ``depleted``,
    and not kept, when less than ``min_remaining_share`` of its characters
    remain.

    One row per input row; repeated rows are judged alike. Null text has no
    words and fails the word rules; a null host is a host of its own. Other
    columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    entries = F.transform(
        lines_of(text), lambda line: F.struct(_line_hash(line).alias("line"), F.char_length(line).alias("chars"))
    )
    # One pass over the texts; all later steps read these counts and hashes.
    found = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(host_column).alias("host"),
            F.xxhash64(text_column).alias("text_hash"),
            F.char_length(text).alias("chars"),
            word_rules(text).alias("rules"),
            entries.alias("lines"),
        ),
        "quality_counts",
    )
    shared = _shared_chars(found, min_documents)
    same = F.col("id").eqNullSafe(F.col("shared_id")) & (F.col("text_hash") == F.col("shared_hash"))
    depleted = F.col("chars") - F.coalesce("shared_chars", F.lit(0)) < min_remaining_share * F.col("chars")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        found.select("id", "text_hash", "chars", "rules.*")
        .join(shared, same, "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & ~depleted).alias("kept"),
            depleted.alias("depleted"),
        )
    )
