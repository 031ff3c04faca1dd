"""Descriptive summaries of clean sales: revenue, units, prices and demand series.

All aggregates are hash aggregates with a partial stage per task, so a SKU or
category holding a large share of the lines is collapsed before the shuffle.
Windows without a partition key only ever run on aggregates with one row per
day, category or product, whose size is bounded by the calendar or the menu.
Grouping drops null keys, and a sum over only nulls is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import exact_sum, hour_of_time, week_ending_sunday, weekday_monday0

SIZE_CODES = ["S", "M", "L", "XL", "XXL"]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def money_sum(col: str) -> Column:
    """Sum money exactly in decimal, so the result does not depend on summation order; 0 when all null."""
    return F.coalesce(exact_sum(col), F.lit(0.0))


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per sale date; null totals are ignored, lines without a SKU count."""
    return sales.groupBy("order_date").agg(money_sum("total_price").alias("revenue"))


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Revenue per category, largest first, ties by category."""
    return (
        sales.groupBy("category")
        .agg(money_sum("total_price").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("category"))
    )


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Each category's percentage of all revenue, rounded half to even to one place."""
    by_category = sales.groupBy("category").agg(money_sum("total_price").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.rint(F.lit(1000.0) * F.col("revenue") / total) / F.lit(10.0))
    return by_category.withColumn("share_pct", share).orderBy(F.desc("revenue"), F.asc("category"))


def monthly_units_by_category(sales: DataFrame) -> DataFrame:
    """Units per month of the year and category; the same month of every year is pooled."""
    return sales.groupBy(F.month("order_date").alias("month"), "category").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units")
    )


def units_by_weekday(sales: DataFrame) -> DataFrame:
    """Units per weekday, always seven rows from Monday (0); null for a day with no line."""
    spark = sales.sparkSession
    days = spark.createDataFrame(
        [(i, name, i >= 4) for i, name in enumerate(DAY_NAMES)],
        "weekday int, day_name string, is_weekend boolean",
    )
    units = sales.groupBy(weekday_monday0("order_date").alias("weekday")).agg(F.sum("quantity").alias("units"))
    return days.join(units, "weekday", "left").select("weekday", "day_name", "units", "is_weekend")


def price_histogram_by_size(sales: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of unit prices over each size's own price range.

    Only the five size codes count. A price x lands in the bin given by the
    number of inner edges lo + i*w (i = 1..bins-1) at most x, so bins are
    closed on the left and the last one on both sides. A constant price uses
    the range lo-0.5 .. hi+0.5. Empty bins are listed with a count of 0.

    The lines are read once: they are first collapsed to a count per
    (size, price), with a partial aggregate in every task, and both the ranges
    and the bin counts come from that aggregate. The ranges have at most one
    row per size code (five), so they are broadcast to it.
    """
    priced = (
        sales.filter(F.col("unit_price").isNotNull() & F.col("size").isin(SIZE_CODES))
        .groupBy("size", "unit_price")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # The bounds read the per-price count (always positive), so the optimiser
    # keeps the per-price aggregate under them and both branches share its
    # exchange: one scan of the lines.
    counted_price = F.when(F.col("lines") > 0, F.col("unit_price"))
    ranges = priced.groupBy("size").agg(F.min(counted_price).alias("lo0"), F.max(counted_price).alias("hi0"))
    ranges = ranges.select(
        "size",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))

    x, lo, w = F.col("unit_price"), F.col("lo"), F.col("w")
    guess = F.least(F.greatest(F.floor((x - lo) / w).cast("int"), F.lit(0)), F.lit(bins - 1))
    # Correct the float guess against the edges themselves: at most one step either way.
    up = F.when((guess < bins - 1) & (lo + (guess + 1) * w <= x), guess + 1).otherwise(guess)
    bin_index = F.when((up >= 1) & (lo + up * w > x), up - 1).otherwise(up)
    counts = priced.join(F.broadcast(ranges), "size").groupBy("size", bin_index.alias("bin")).agg(
        F.sum("lines").alias("line_count")
    )
    grid = ranges.select("size", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["size", "bin"], "left").select(
        "size",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def weekday_hour_pivot(sales: DataFrame) -> DataFrame:
    """Units by weekday and hour of day, in long form.

    Hours are those seen in any line with a readable time. A weekday with timed
    lines shows 0 for hours it has none in; a weekday with no timed line shows
    null for every hour.

    The lines are aggregated once into weekday x hour cells. There are at most
    7 x 24 of them, so they are packed into one row and the grid of every
    weekday with every seen hour is built from that row, without reading the
    lines again.
    """
    timed = sales.select(
        weekday_monday0("order_date").alias("weekday"), hour_of_time("order_time").alias("hour"), "quantity"
    ).filter(F.col("hour").isNotNull())
    cells = timed.groupBy("weekday", "hour").agg(F.sum("quantity").alias("units"))
    packed = cells.agg(F.collect_list(F.struct("weekday", "hour", "units")).alias("cells"))
    hours = F.array_distinct(F.transform("cells", lambda c: c["hour"]))
    grid = packed.select("cells", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")).select(
        "cells", "weekday", F.explode(hours).alias("hour")
    )
    day, hour = F.col("weekday"), F.col("hour")
    active = F.exists("cells", lambda c: c["weekday"] == day)
    cell = F.get(F.filter("cells", lambda c: (c["weekday"] == day) & (c["hour"] == hour)), 0)
    return grid.select(
        "weekday", "hour", F.when(active, F.coalesce(cell["units"], F.lit(0.0))).alias("units")
    )


def revenue_moving_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Trailing mean of revenue over the row and the ``rows - 1`` rows before it.

    Rows, not calendar days: closed days are skipped over. Null until a full
    window exists. Runs on the daily aggregate, one row per sale date.
    """
    w = Window.orderBy("order_date").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "order_date",
        "revenue",
        F.when(F.count(F.lit(1)).over(w) == rows, F.avg("revenue").over(w)).alias(f"moving_avg_{rows}"),
    )


def top_products(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` product names with the most units, sizes pooled; ties by name."""
    units = (
        sales.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("quantity").alias("units"))
    )
    return ranked_top(units, "units", "product_name", n)


def top_skus(daily: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` SKUs with the most historical units; ties by SKU."""
    units = daily.groupBy("sku").agg(F.sum("y").alias("units"))
    return ranked_top(units, "units", "sku", n)


def ranked_top(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """First ``n`` rows by ``value`` descending and ``key`` ascending, numbered 1..n.

    The limit runs as a per-partition top-k, so only n rows per task move.
    """
    top = df.orderBy(F.desc(value), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc(value), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def daily_sku_demand(sales: DataFrame) -> DataFrame:
    """Units per SKU and sale date: the series every forecast is fitted on.

    Lines without a SKU are left out. Days without a sale are absent, not 0,
    so means and fits describe days with a sale and slow sellers are
    over-forecast; one unit ever sold forecasts seven a week.
    """
    return (
        sales.filter(F.col("sku").isNotNull())
        .groupBy("sku", F.col("order_date").alias("ds"))
        .agg(F.sum("quantity").alias("y"))
    )


def daily_sku_demand_from_summary(summary: DataFrame) -> DataFrame:
    """The daily demand series read off ``cleaning.sales_line_summary``.

    The summary already has one row per kept (SKU, day), so this is a filter
    and a projection, with the same values as ``daily_sku_demand``.
    """
    return summary.filter(F.col("kept") & F.col("sku").isNotNull()).select(
        "sku", F.col("order_date").alias("ds"), F.col("units").alias("y")
    )


def calendar_features(daily: DataFrame) -> DataFrame:
    """Adds weekday (Monday 0), month and ISO-8601 week number of ``ds``."""
    return daily.withColumns(
        {
            "weekday": weekday_monday0("ds"),
            "month": F.month("ds"),
            "week": F.weekofyear("ds"),
        }
    )


def weekly_totals_with_gaps(df: DataFrame, key: str, date_col: str, value: str, out: str) -> DataFrame:
    """Sum ``value`` per key and week ending Sunday, with empty weeks inside each key's span as 0.

    Each weekly total also emits the empty weeks up to the key's next week
    with a total (found with ``lead`` over the key's weeks), so the input is
    aggregated once and no join or second pass is needed.
    """
    weekly = df.groupBy(key, week_ending_sunday(date_col).alias("week_end")).agg(F.sum(value).alias(out))
    following = F.lead("week_end").over(Window.partitionBy(key).orderBy("week_end"))
    last_empty = F.coalesce(F.date_sub("following", 7), F.col("week_end"))
    spread = weekly.withColumn("following", following).select(
        key,
        out,
        F.posexplode(F.sequence("week_end", last_empty, F.expr("INTERVAL 7 DAYS"))).alias("offset", "week"),
    )
    return spread.select(
        key,
        F.col("week").alias("week_end"),
        F.when(F.col("offset") == 0, F.coalesce(F.col(out), F.lit(0.0))).otherwise(F.lit(0.0)).alias(out),
    )


def weekly_sku_actuals(daily: DataFrame) -> DataFrame:
    """Units per SKU and week ending Sunday, empty weeks inside the SKU's span as 0."""
    return weekly_totals_with_gaps(daily, "sku", "ds", "y", "units")


def weekly_actual_vs_forecast(daily: DataFrame, forecast: DataFrame, n: int = 6) -> DataFrame:
    """Weekly actual and forecast units side by side for the ``n`` best-selling SKUs."""
    top = top_skus(daily, n).select("sku")
    actual = weekly_sku_actuals(daily.join(top, "sku", "left_semi")).withColumn("series", F.lit("actual"))
    predicted = weekly_totals_with_gaps(forecast.join(top, "sku", "left_semi"), "sku", "ds", "yhat", "units")
    predicted = predicted.withColumn("series", F.lit("forecast"))
    cols = ["sku", "series", "week_end", "units"]
    return actual.select(*cols).unionByName(predicted.select(*cols))


def daily_order_summary(sales: DataFrame) -> DataFrame:
    """Orders, lines, units, revenue and average order value per sale date.

    Orders are distinct order ids (lines without one are counted as lines
    only). The distinct count runs as a two-level aggregate on (date, order),
    so no single task ever holds a day's order ids.
    """
    per_order = (
        sales.groupBy("order_date", "order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            exact_sum("total_price").alias("revenue"),
        )
    )
    daily = per_order.groupBy("order_date").agg(
        F.count("order_id").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )
    return daily.withColumn(
        "avg_order_value", F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders"))
    )


def deduplicated_daily_demand(sales: DataFrame) -> DataFrame:
    """Daily units per SKU with every received line counted once, beside the figure with repeats.

    Lines received more than once share a line id and are copies, so each id
    is collapsed to one line (the smallest of its copies, for a deterministic
    pick) with its copy count. ``y`` counts each line once, ``y_with_repeats``
    is what ``daily_sku_demand`` reports, and ``extra_copies`` is how many
    repeated lines went into that day. The first aggregate runs a partial
    stage per task, so a heavily repeated id is collapsed before the shuffle.
    """
    lines = (
        sales.filter(F.col("sku").isNotNull())
        .groupBy("line_id")
        .agg(
            F.min(F.struct("order_date", "sku", "quantity")).alias("line"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    quantity, copies = F.col("line.quantity"), F.col("copies")
    return lines.groupBy(F.col("line.sku").alias("sku"), F.col("line.order_date").alias("ds")).agg(
        F.sum(quantity).alias("y"),
        F.sum(quantity * copies).alias("y_with_repeats"),
        F.sum(copies - 1).alias("extra_copies"),
    )
