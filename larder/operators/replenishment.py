"""From weekly SKU forecasts and recipes to a ranked ingredient purchase order.

The recipe table is a bill of materials whose size follows the menu, not the
sales volume. The weekly forecast has one row per SKU. Both sides of the
recipe joins are therefore small; Spark broadcasts them when their measured
size is under the broadcast threshold (statically from file statistics, or at
run time by adaptive execution) and falls back to a shuffle join otherwise.
The joins with daily series (ingredient usage history) are on SKU, and the
daily series has at most one row per SKU and day, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import exact_sum, round_half_even, strip_whitespace


def explode_recipes(weekly: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per weekly SKU and matching recipe line: units x grams per line.

    SKUs compare exactly. Repeated recipe lines each give a row; SKUs without a
    recipe and recipe SKUs without a forecast give none.
    """
    return weekly.join(recipes, "sku", "inner").select(
        "sku",
        "ingredient",
        "predicted_qty_week",
        "grams",
        (F.col("predicted_qty_week") * F.col("grams")).alias("total_grams"),
    )


def skus_without_recipe(weekly: DataFrame, recipes: DataFrame) -> DataFrame:
    """Forecast SKUs with no recipe line; they add nothing to the order."""
    return weekly.select("sku").join(recipes.select("sku"), "sku", "left_anti")


def ingredient_requirements(usage: DataFrame) -> DataFrame:
    """Grams needed per ingredient over the week; zero totals stay.

    The total is an exact decimal sum, so the half-even rounding of the
    buffered grams cannot flip with the order partial sums arrive in.
    """
    return usage.groupBy("ingredient").agg(exact_sum("total_grams").alias("required_grams"))


def apply_safety_buffer(requirements: DataFrame, buffer: float = 0.10) -> DataFrame:
    """Add the buffer and round half to even to whole grams; kilograms from the rounded grams.

    The buffer stays a double, so 55 x 1.1 = 60.50000000000001 rounds to 61.
    """
    with_buffer = round_half_even(F.col("required_grams") * F.lit(1.0 + buffer))
    return requirements.withColumn("with_buffer_grams", with_buffer).withColumn(
        "with_buffer_kg", round_half_even(F.col("with_buffer_grams") / F.lit(1000.0), 3)
    )


def rank_ingredients(requirements: DataFrame) -> DataFrame:
    """Number ingredients 1..N by buffered grams, largest first; ties by name, never shared.

    One row per ingredient, so the unpartitioned window is bounded by the menu.
    """
    w = Window.orderBy(F.desc("with_buffer_grams"), F.asc("ingredient"))
    return requirements.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "ingredient",
        "required_grams",
        "with_buffer_grams",
        "with_buffer_kg",
    )


def purchase_order(weekly: DataFrame, recipes: DataFrame, buffer: float = 0.10) -> DataFrame:
    """The ranked weekly purchase order: explode, total, buffer and rank."""
    usage = explode_recipes(weekly, recipes)
    return rank_ingredients(apply_safety_buffer(ingredient_requirements(usage), buffer))


def top_ingredients(order: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest order lines in kilograms."""
    return order.filter(F.col("rank") <= n).select("rank", "ingredient", "with_buffer_kg")


def ingredient_usage_history(daily: DataFrame, recipes: DataFrame) -> DataFrame:
    """Grams of each ingredient past sales consumed per day: daily units x recipe grams."""
    return (
        daily.join(recipes, "sku", "inner")
        .groupBy("ds", "ingredient")
        .agg(F.sum(F.col("y") * F.col("grams")).alias("grams_used"))
    )


def ingredient_forecast_daily(forecast: DataFrame, recipes: DataFrame) -> DataFrame:
    """Forecast grams of each ingredient per day of the coming week; no rounding or buffer."""
    return (
        forecast.join(recipes, "sku", "inner")
        .groupBy("ds", "ingredient")
        .agg(F.sum(F.col("yhat") * F.col("grams")).alias("grams_forecast"))
    )


def order_vs_recent_usage(order: DataFrame, daily: DataFrame, recipes: DataFrame, weeks: int = 4) -> DataFrame:
    """Each ordered ingredient beside the mean weekly grams sales used over the last ``weeks`` weeks.

    The window is the ``7 x weeks`` days ending at the last sale date over all
    SKUs. ``order_to_usage`` is the buffered order divided by that mean (null
    when nothing was used), a quick check of an order against recent demand:
    far above 1 points at an over-forecast, far below at a stale SKU left out.
    Usage is a join of the daily series with the recipes and an aggregate per
    ingredient; the last date is a one-row aggregate used as a constant.
    """
    last = daily.agg(F.max("ds")).first()[0]
    recent = daily.filter(F.col("ds") > F.date_sub(F.lit(last), 7 * weeks)) if last else daily.filter(F.lit(False))
    usage = ingredient_usage_history(recent, recipes).groupBy("ingredient").agg(
        (F.sum("grams_used") / F.lit(float(weeks))).alias("mean_weekly_grams")
    )
    used = F.coalesce(F.col("mean_weekly_grams"), F.lit(0.0))
    return order.join(usage, "ingredient", "left").select(
        "rank",
        "ingredient",
        "with_buffer_grams",
        used.alias("mean_weekly_grams"),
        F.when(used != 0, F.col("with_buffer_grams") / used).alias("order_to_usage"),
    )


def printed_ingredients(sales: DataFrame) -> DataFrame:
    """Lines and units per SKU and ingredient printed on its tickets.

    An ingredient counts once per line. A row with null ``ingredient`` per SKU
    counts all its lines that have an ingredient list, so one pass gives both.
    """
    parts = F.transform(F.split("ingredient_list", ","), strip_whitespace)
    names = F.array_distinct(F.filter(parts, lambda name: name != ""))
    return (
        sales.filter(F.col("sku").isNotNull() & F.col("ingredient_list").isNotNull())
        .select("sku", "quantity", F.explode(F.concat(F.array(F.lit(None).cast("string")), names)).alias("ingredient"))
        .groupBy("sku", "ingredient")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )


def recipe_gap_report(printed: DataFrame, recipes: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Ingredients printed on at least ``min_share`` of a SKU's lines that its recipe gives no weight.

    ``printed`` comes from ``printed_ingredients``. The share leaves out notes
    typed at the till. ``problem`` says what is missing: the whole recipe, the
    ingredient in it, or its weight. Such ingredients are short in every order.
    """
    totals = printed.filter(F.col("ingredient").isNull()).select("sku", F.col("lines").alias("sku_lines"))
    weights = recipes.groupBy("sku", "ingredient").agg(F.max("grams").alias("grams"))
    with_recipe = recipes.select("sku").distinct().withColumn("has_recipe", F.lit(True))
    problem = (
        F.when(F.col("has_recipe").isNull(), F.lit("no_recipe"))
        .when(F.col("grams").isNull(), F.lit("no_ingredient"))
        .otherwise(F.lit("no_weight"))
    )
    return (
        printed.filter(F.col("ingredient").isNotNull())
        .join(totals, "sku")
        .filter(F.col("lines") >= F.lit(min_share) * F.col("sku_lines"))
        .join(weights, ["sku", "ingredient"], "left")
        .filter(F.coalesce(F.col("grams") <= 0, F.lit(True)))
        .join(with_recipe, "sku", "left")
        .select("sku", "ingredient", "lines", "units", problem.alias("problem"))
    )
