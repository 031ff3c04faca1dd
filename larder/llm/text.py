"""Text rules that several operators share, as Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The text split at line feeds; null and empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def line_key(line: Column) -> Column:
    """A line without surrounding spaces and with A-Z in lower case; other letters stay."""
    stripped = F.btrim(line, F.lit(SPACES))
    # lower() is much faster than translate() and gives the same where only A-Z can change.
    only_ascii = F.octet_length(stripped) == F.char_length(stripped)
    other_capitals = F.rlike(stripped, F.lit("[\\p{Lu}\\p{Lt}\\p{So}\\p{Nl}&&[^\\x00-\\x7F]]"))
    return F.when(only_ascii | ~other_capitals, F.lower(stripped)).otherwise(ascii_lower(stripped))


def line_hash(line: Column) -> Column:
    """64-bit hash of the line's key; null for a line of spaces only."""
    key = line_key(line)
    return F.when(key != "", F.xxhash64(key))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a loop over an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
