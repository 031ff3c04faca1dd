"""Orders, units and revenue for every combination of month, weekday, category and size, with all subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import weekday_monday0
from larder.operators.analytics import money_sum

DIMENSIONS = ("month", "weekday", "category", "size")


def sales_cube(sales: DataFrame) -> DataFrame:
    """One row per combination that has lines; null in a dimension stands for all its values.

    Different orders don't add up over combinations, so each order's lines are
    gathered once, and the order counts once in every combination that it
    touches. Those ones, like units and revenue, are then summed in parts, so
    only as many rows as there are combinations leave a task after that.
    """
    lines = sales.select(
        "order_id",
        F.trunc("order_date", "month").alias("month"),
        weekday_monday0("order_date").alias("weekday"),
        "category",
        "size",
        "quantity",
        "total_price",
    )
    line = F.struct(*DIMENSIONS, "quantity", "total_price")
    orders = lines.groupBy("order_id").agg(F.collect_list(line).alias("lines"))

    def touched(kept: tuple[bool, ...]) -> F.Column:
        """The distinct combinations of an order's lines with only some dimensions kept."""
        types = dict(lines.dtypes)

        def combination(entry: F.Column) -> F.Column:
            values = [entry[name] if keep else F.lit(None).cast(types[name]) for name, keep in zip(DIMENSIONS, kept, strict=True)]
            return F.struct(*[value.alias(name) for name, value in zip(DIMENSIONS, values, strict=True)])

        return F.array_distinct(F.transform("lines", combination))

    everywhere = F.concat(*[touched(kept) for kept in product((True, False), repeat=len(DIMENSIONS))])
    nothing = F.lit(0.0)
    counted = orders.select(F.inline(everywhere)).groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("orders"))
    cells = (
        orders.select(F.inline("lines"))
        .groupBy(*DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), money_sum("total_price").alias("revenue"))
    )
    sums = cells.cube(*DIMENSIONS).agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"), money_sum("revenue").alias("revenue"))
    both = counted.select("*", F.lit(0).cast("long").alias("lines"), nothing.alias("units"), nothing.alias("revenue")).unionByName(
        sums.select(*DIMENSIONS, F.lit(0).cast("long").alias("orders"), "lines", "units", "revenue")
    )
    return (
        both.groupBy(*DIMENSIONS)
        .agg(*[F.sum(name).alias(name) for name in ("orders", "lines", "units", "revenue")])
        .filter("lines > 0")
    )
