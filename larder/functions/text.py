"""Text cleaning expressions: whitespace, numbers, ISO dates and derived keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII whitespace, the four
# information separators, NEL, no-break space, the Unicode space separators,
# and the line and paragraph separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex character class, in \x{...} escapes that both Java
# regex and RE2 (DuckDB) read.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# An optionally signed decimal with optional fraction and exponent:
# '1', '1.0', '-1', '0.5', '.5', '1e2'. NaN, infinities and currency text fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same with at most 200 digits on each side and an exponent of two digits, which always fits a double.
USUAL_NUMBER_PATTERN = r"^[+-]?([0-9]{1,200}(\.[0-9]{0,200})?|\.[0-9]{1,200})([eE][+-]?[0-9]{1,2})?\z"

# ISO day, optionally followed by one space and a time of day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's plain trim removes spaces only).

    ``btrim`` with an explicit character set strips without a regex.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE_CHARS))


def parse_number(col: Column | str) -> Column:
    """Read text as a double, or null when it is not a plain decimal number.

    Surrounding whitespace is ignored. The regex screen keeps out what a bare
    cast would accept but a number column must not hold: 'NaN', 'Infinity',
    '1d', currency signs and words. Numbers too large for a double are null too.
    Null in, null out.
    """
    text = strip_whitespace(col)
    number = text.try_cast("double")
    # Only text that may be too large is read twice, for the comparison.
    may_fit = text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf"))
    return F.when(text.rlike(USUAL_NUMBER_PATTERN), number).when(may_fit, number)


def parse_iso_date(col: Column | str) -> Column:
    """Read ISO text 'YYYY-MM-DD' (optionally ' HH:MM:SS') as its day, else null.

    Impossible days such as 2024-02-30 are null; the time part is discarded.
    No trimming: padded text is not ISO text. The pattern fixes the shape, so
    a plain date cast of the first ten characters does the calendar check.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


ISO_DATE = "YYYY-MM-DD"
_DATE_PARTS = {
    "YYYY": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "DD": "(?<day>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "D": "(?<day>[0-9]{1,2})",
}


def parse_date(col: Column | str, date_format: str) -> Column:
    """Read text in one written form as its day, or null when the whole text does not fit.

    ``date_format`` is made of YYYY, MM, DD (all digits given), M, D (one or two
    digits) and separators, such as 'DD-MM-YYYY' or 'M/D/YYYY'. 'YYYY-MM-DD'
    also accepts a time of day, as ``parse_iso_date`` does.
    """
    if date_format == ISO_DATE:
        return parse_iso_date(col)
    c = F.col(col) if isinstance(col, str) else col
    pattern = re.sub("YYYY|MM|DD|M|D", lambda part: _DATE_PARTS[part[0]], re.escape(date_format))
    whole = f"^{pattern}\\z"
    iso = F.regexp_replace(c, whole, "${year}-${month}-${day}")
    return F.when(c.rlike(whole), iso.try_cast("date"))


def first_date(col: Column | str, date_formats: Sequence[str]) -> tuple[Column, Column]:
    """The day given by the first format that fits, and that format's number from 1; both null if none fits."""
    days = [parse_date(col, date_format) for date_format in date_formats]
    numbers = [F.when(day.isNotNull(), F.lit(i)) for i, day in enumerate(days, start=1)]
    return F.coalesce(*days), F.coalesce(*numbers)


def title_label(col: Column | str) -> Column:
    """A key as a display label: '_' as space, each run of letters with a capital first letter."""
    spaced = F.translate(F.col(col) if isinstance(col, str) else col, "_", " ")
    runs = F.regexp_extract_all(spaced, F.lit("\\p{L}+|\\P{L}+"), F.lit(0))
    return F.array_join(F.transform(runs, F.initcap), "")


def name_to_key(col: Column | str) -> Column:
    """Lower-case a display name and replace every character outside a-z0-9 by '_'.

    One underscore per character; runs are not collapsed, so 'Jalapeño Señor'
    gives 'jalape_o_se_or'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "_")
