"""Ingredient orders that suffice for a chosen share of weeks.

Weeks are seven days long and counted back from the last sale date. Each SKU's
coming week is forecast from its sales over the weeks before. Forecasts and
actual sales go through the recipes, which gives the forecast error of every
past week and ingredient, with busy weeks of several SKUs falling together as
they did. The order adds to the expected use the error that the chosen share of
the past year's weeks did not exceed.

All tables here have at most one row per SKU or ingredient and week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weeks of sales behind a forecast, and of forecast errors behind an order.
FORECAST_WEEKS = 8
ERROR_WEEKS = 52


def weekly_units(daily: DataFrame, last_date: dt.date) -> DataFrame:
    """Per SKU and week since its first sale, the coming week included: units sold, and forecast from the weeks before.

    ``week`` counts back from the last sale date: 0 is the coming week, -1 the
    week before. The forecast is null in the week of the first sale, and in the
    first ``FORECAST_WEEKS`` after it rests on the days since then.
    """
    week = (F.floor((F.datediff("ds", F.lit(last_date)) + 6) / 7) - 1).cast("int")
    sold = daily.groupBy("sku", week.alias("week")).agg(
        F.sum("y").alias("units"), F.min("ds").alias("first_day")
    )
    span = sold.groupBy("sku").agg(F.min("week").alias("first_week"), F.min("first_day").alias("first_sale"))
    weeks = span.select("sku", "first_sale", F.explode(F.sequence("first_week", F.lit(0))).alias("week"))
    before = Window.partitionBy("sku").orderBy("week").rowsBetween(-FORECAST_WEEKS, -1)
    week_start = F.date_add(F.lit(last_date), F.col("week") * 7 + 1)
    days = F.least(F.datediff(week_start, "first_sale"), F.lit(7 * FORECAST_WEEKS))
    units = F.coalesce("units", F.lit(0.0))
    return (
        weeks.join(sold.drop("first_day"), ["sku", "week"], "left")
        .withColumn("forecast", F.when(days > 0, F.sum(units).over(before) * 7 / days))
        .select("sku", "week", week_start.alias("week_start"), units.alias("units"), "forecast")
    )


def service_level_order(
    daily: DataFrame, recipes: DataFrame, last_date: dt.date, share: float = 0.95, past_weeks: int = 26, buffer: float = 0.10
) -> DataFrame:
    """Order per ingredient for the coming week and, as it would have been, for each of ``past_weeks`` before.

    ``order_grams`` suffices with probability ``share``: of n past errors it
    adds the one at place ``share * (n + 1)`` in rising order. With too few for
    that, it adds the largest one, but no less than the flat ``buffer``. Both figures use only
    sales before the week. ``used_grams`` and ``covered`` are null for the coming week.
    """
    grams = recipes.groupBy("sku", "ingredient").agg(F.sum("grams").alias("grams"))
    used = (
        weekly_units(daily, last_date)
        .join(grams, "sku")
        .groupBy("ingredient", "week", "week_start")
        .agg(
            F.greatest(F.coalesce(F.sum(F.col("forecast") * F.col("grams")), F.lit(0.0)), F.lit(0.0)).alias("expected_grams"),
            F.sum(F.col("units") * F.col("grams")).alias("used_grams"),
            F.count("forecast").alias("forecasts"),
        )
        .filter(F.col("forecasts") > 0)
    )
    before = Window.partitionBy("ingredient").orderBy("week").rangeBetween(-ERROR_WEEKS, -1)
    errors = F.array_sort(F.collect_list(F.col("used_grams") - F.col("expected_grams")).over(before))
    place = F.ceil(F.round(F.lit(share) * (F.size("errors") + 1), 9)).cast("int")
    enough = place <= F.size("errors")
    largest = F.greatest(F.get("errors", F.size("errors") - 1), F.lit(buffer) * F.col("expected_grams"))
    extra = F.when(enough, F.get("errors", place - 1)).otherwise(largest)
    past = F.col("week") < 0
    return (
        used.withColumn("errors", errors)
        .filter(F.col("week") >= -past_weeks)
        .withColumn("order_grams", F.greatest(F.col("expected_grams") + extra, F.lit(0.0)))
        .select(
            "ingredient",
            "week_start",
            "expected_grams",
            "order_grams",
            F.when(past, F.col("used_grams")).alias("used_grams"),
            F.when(past, F.col("order_grams") >= F.col("used_grams")).alias("covered"),
        )
    )


def coverage(orders: DataFrame, buffer: float = 0.10) -> DataFrame:
    """One row: the share of past rows that the order covers, and the share that a flat buffer would have covered."""
    flat = F.col("expected_grams") * (1 + buffer) >= F.col("used_grams")
    past = orders.filter(F.col("covered").isNotNull())
    return past.agg(
        F.count(F.lit(1)).alias("past_rows"),
        F.avg(F.col("covered").cast("int")).alias("covered_share"),
        F.avg(flat.cast("int")).alias("flat_buffer_share"),
    )
