"""The real SKU of order lines whose SKU is missing or padded.

Cleaning gives such lines a SKU of their own (a key made from the product name,
or the padded text), which no recipe has, so their demand never reaches the
order. Lines that carry a proper SKU show which one a product and size has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import strip_whitespace
from larder.operators.cleaning import annotate_sales


def lines_with_till_sku(raw: DataFrame) -> DataFrame:
    """Clean lines with ``till_sku``, the SKU text left without surrounding white space, and ``lost``.

    ``till_sku`` is null if nothing is left. ``lost`` is true if the SKU was missing or padded.
    """
    clean = annotate_sales(raw.withColumn("till_sku", F.col("sku"))).filter("kept")
    stripped = F.nullif(strip_whitespace("till_sku"), F.lit(""))
    return clean.withColumns({"lost": ~F.col("till_sku").eqNullSafe(stripped) | stripped.isNull(), "till_sku": stripped})


def product_day_units(lines: DataFrame) -> DataFrame:
    """Lines and units per product, size, SKU and day: small enough to keep, and all that the lookups need."""
    return lines.groupBy("product_name", "size", "sku", "till_sku", "lost", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")
    )


def product_skus(units: DataFrame) -> DataFrame:
    """The SKU that most sound lines of a product and size carry; ties go to the least."""
    per_sku = units.filter(~F.col("lost")).groupBy("product_name", "size", "sku").agg(F.sum("lines").alias("lines"))
    best = F.min(F.struct(-F.col("lines"), F.col("sku")))
    return per_sku.groupBy("product_name", "size").agg(best["sku"].alias("usual_sku"))


def with_found_sku(lines: DataFrame, usual: DataFrame) -> DataFrame:
    """Lost lines with ``found_sku``: their own text without padding, else the usual SKU of product and size."""
    return (
        lines.filter("lost")
        .join(usual, ["product_name", "size"], "left")
        .withColumn("found_sku", F.coalesce("till_sku", "usual_sku"))
    )


def recovered_daily_demand(units: DataFrame, usual: DataFrame) -> DataFrame:
    """Units per SKU and day, lost lines counted under the SKU found for them; without one they keep theirs."""
    sound = units.filter(~F.col("lost")).select("sku", "order_date", "quantity")
    found = with_found_sku(units, usual).select(F.coalesce("found_sku", "sku").alias("sku"), "order_date", "quantity")
    return (
        sound.unionByName(found)
        .filter(F.col("sku").isNotNull())
        .groupBy("sku", F.col("order_date").alias("ds"))
        .agg(F.sum("quantity").alias("y"))
    )
