"""Column expressions shared by every operator.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""
from larder.functions.text import (
    ISO_DATE,
    NUMBER_PATTERN,
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
    first_date,
    name_to_key,
    parse_date,
    parse_iso_date,
    parse_number,
    strip_whitespace,
    title_label,
)
from larder.functions.numeric import exact_sum, round_half_even

__all__ = [
    "ISO_DATE",
    "NUMBER_PATTERN",
    "WHITESPACE_CHARS",
    "WHITESPACE_CLASS",
    "exact_sum",
    "first_date",
    "name_to_key",
    "parse_date",
    "parse_iso_date",
    "parse_number",
    "round_half_even",
    "strip_whitespace",
    "title_label",
]
