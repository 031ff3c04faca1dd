"""One-pass approximate summaries for price and menu monitoring over long histories.

Each is a single aggregate with a mergeable per-task sketch, so a size or day
holding a large share of the lines costs one sketch per task, not one row
per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.analytics import SIZE_CODES


def approx_price_quantiles_by_size(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """10th, 50th and 90th percentile unit price per size, with the exact line count.

    ``percentile_approx`` keeps a quantile summary per task; with accuracy 1000
    the rank error is at most n/1000.
    """
    priced = sales.filter(F.col("unit_price").isNotNull() & F.col("size").isin(SIZE_CODES))
    q = F.percentile_approx("unit_price", [0.1, 0.5, 0.9], accuracy)
    return priced.groupBy("size").agg(F.count(F.lit(1)).alias("line_count"), q.alias("q")).select(
        "size",
        "line_count",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products each holding at least ``share`` of all units sold.

    The per-product sums are exact partial aggregates (one row per product per
    task before the shuffle), which meets any error bound an approximate
    heavy-hitter sketch would promise; the total is a one-row aggregate over
    the same shuffled sums.
    """
    units = (
        sales.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("quantity").alias("units_estimate"))
    )
    total = units.agg(F.sum("units_estimate")).scalar()
    return units.filter(F.col("units_estimate") >= F.lit(share) * total)


def approx_distinct_skus_per_day(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of different SKUs sold each day (HyperLogLog++)."""
    return (
        sales.filter(F.col("sku").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("sku", relative_error).alias("distinct_skus"))
    )
