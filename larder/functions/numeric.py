"""Numeric expressions with the rounding rules of the replenishment reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int = 0) -> Column:
    """Round half to even on the scaled double, as spreadsheet-era pandas code does.

    ``rint(x * 10^k) / 10^k`` keeps the double arithmetic of the scaling step,
    so 55 * 1.1 = 60.50000000000001 rounds to 61. Spark's ``round`` rounds half
    up and ``bround`` rounds the exact decimal, which both differ on such values.
    """
    c = F.col(col) if isinstance(col, str) else col
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def exact_sum(col: Column | str) -> Column:
    """Sum that does not depend on the order in which tasks add their partial sums.

    Terms below a billion are added as DECIMAL(38, 18), which is exact, so
    later half-even rounding gives the same answer on every run. Larger terms,
    which no till or recipe holds, are added as doubles instead of overflowing.
    """
    c = F.col(col) if isinstance(col, str) else col
    usual = F.abs(c) < F.lit(1e9)
    exact = F.sum(F.when(usual, c).cast("decimal(38,18)")).cast("double")
    large = F.sum(F.when(~usual, c).cast("double"))
    return F.coalesce(exact + large, exact, large)
