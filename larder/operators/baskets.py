"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import cut_lineage


def products_bought_together(sales: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of products found together in at least ``min_share`` of the orders, with their lift.

    A product counts once per order. A pair can't be more frequent than its
    products, so products below the limit are dropped before pairs are formed.
    The rest are gathered per order and paired inside it; orders grow with
    their customers' appetite, not with the data, and each distinct product
    of an order is held once. Counts are summed in parts before they meet.

    ``lift`` above 1: bought together more often than by chance.
    """
    baskets = cut_lineage(
        sales.filter(F.col("product_name").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_name")).alias("products"))
    )
    orders = baskets.count()
    least = F.lit(min_share) * F.lit(orders) - 1e-9
    singles = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    frequent = cut_lineage(singles.filter(F.col("orders") >= least))
    kept = (
        baskets.select("order_id", F.explode("products").alias("product"))
        .join(frequent.select("product"), "product", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("product")).alias("products"))
        .filter(F.size("products") > 1)
    )
    later = F.transform("products", lambda a, place: F.transform(F.slice("products", place + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = kept.select(F.inline(F.flatten(later))).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))

    def counts(side: str) -> DataFrame:
        return frequent.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))

    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.filter(F.col("orders_together") >= least)
        .join(counts("a"), "product_a")
        .join(counts("b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
