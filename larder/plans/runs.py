"""Composed jobs: the forecast run and the replenishment run.

A replenishment run reads raw order lines and recipes, cleans both, builds
the daily series, forecasts every SKU, multiplies the weekly forecast through
the recipes and writes the ranked purchase order with its reports.

Two intermediates are reused several times and are costly to rebuild: the
daily series (a full scan of the order lines) and the model output (one fit
per SKU). Both are checkpointed to the shared checkpoint folder, which cuts
their lineage: losing an executor afterwards does not rerun the scan or the
fits.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import RunConfig
from larder.functions import title_label
from larder.operators import analytics, cleaning, forecasting, replenishment
from larder.session import cut_lineage
from larder.sources.sinks import stored_table, write_csv, write_table


@dataclass
class ForecastResult:
    """Every table a forecast run produces."""

    daily: DataFrame
    routes: DataFrame
    last_date: dt.date
    window: DataFrame
    model_output: DataFrame
    forecast: DataFrame
    scores: DataFrame
    evaluation: DataFrame
    weekly: DataFrame


def run_forecast(
    daily: DataFrame,
    config: RunConfig = RunConfig(),
    fitter: forecasting.Fitter | None = None,
    checkpoint: bool = True,
    daily_stored: bool = False,
    backtest: bool = True,
) -> ForecastResult:
    """Route, fit, backtest and forecast every SKU of a daily series table.

    ``daily_stored`` says the series is already read from stored files, so
    only the model output needs its lineage cut. Without ``backtest`` each SKU
    is fitted once and all hold-out errors are null.
    """
    if checkpoint and not daily_stored:
        daily = cut_lineage(daily)
    last_date = forecasting.last_sale_date(daily)
    routes = forecasting.route_series(daily, config.min_history)
    model_output = forecasting.fit_series_models(
        daily, routes, last_date, config, fitter, backtest=backtest
    )
    if checkpoint:
        model_output = cut_lineage(model_output)
    forecast = forecasting.forecast_demand(routes, model_output, last_date, config)
    scores = forecasting.backtest_mape(daily, routes, model_output, config)
    evaluation = forecasting.model_evaluation(routes, scores, model_output)
    return ForecastResult(
        daily=daily,
        routes=routes,
        last_date=last_date,
        window=forecasting.forecast_window(daily, config.horizon),
        model_output=model_output,
        forecast=forecast,
        scores=scores,
        evaluation=evaluation,
        weekly=forecasting.weekly_forecast(forecast),
    )


SUMMARY_FIELDS = [
    "Report Generated",
    "Forecast Period",
    "Forecast Horizon",
    "Total SKUs Modelled",
    "Seasonal Models",
    "Mean-Fallback Models",
    "Overall MAPE (%)",
    "Safety Buffer Applied",
    "Total Ingredients",
]


def run_summary(
    evaluation: DataFrame,
    order: DataFrame,
    window: DataFrame,
    generated_at: dt.datetime,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """The nine-field cover sheet of a run, as (position, field, value) rows.

    The counts come from one-row aggregates; the values are formatted on the
    driver so the error is rounded correctly from the double.
    """
    spark = evaluation.sparkSession
    counts = evaluation.agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("method") == forecasting.SEASONAL).alias("seasonal"),
        F.count_if(F.col("method") == forecasting.FALLBACK).alias("fallback"),
        F.avg("mape").alias("overall"),
    ).first()
    ingredients = order.count()
    period = window.select("period_label").first()
    overall = counts["overall"]
    values = [
        generated_at.strftime("%Y-%m-%d %H:%M"),
        period[0] if period else None,
        f"{config.horizon} days",
        str(counts["skus"]),
        str(counts["seasonal"]),
        str(counts["fallback"]),
        "N/A" if overall is None else f"{overall * 100:.2f}%",
        f"{config.safety_buffer * 100:.0f}%",
        str(ingredients),
    ]
    rows = [(i + 1, field, value) for i, (field, value) in enumerate(zip(SUMMARY_FIELDS, values))]
    return spark.createDataFrame(rows, "position int, field string, value string")


def report_tables(
    summary: DataFrame, order: DataFrame, weekly: DataFrame, evaluation: DataFrame, buffer: float = 0.10
) -> dict[str, DataFrame]:
    """The four report sheets with display headings, ready for a spreadsheet or CSV."""
    pct = round(buffer * 100)
    return {
        "summary": summary.select(F.col("field").alias("Field"), F.col("value").alias("Value")),
        "purchase_order": order.select(
            F.col("rank").alias("#"),
            F.col("ingredient").alias("Ingredient"),
            F.col("required_grams").alias("Base Requirement (g)"),
            F.col("with_buffer_grams").alias(f"Order Qty incl. {pct}% Buffer (g)"),
            F.col("with_buffer_kg").alias("Order Qty (kg)"),
        ),
        "forecast_by_sku": weekly.select(
            F.col("sku").alias("SKU"),
            title_label("sku").alias("Label"),
            F.col("predicted_qty_week").alias("Predicted Units"),
        ),
        "model_evaluation": evaluation.select(
            F.col("sku").alias("SKU"), F.col("mape_pct").alias("MAPE (%)"), F.col("method").alias("Method")
        ),
    }


SHEET_TITLES = {
    "summary": "Summary",
    "purchase_order": "Purchase Order",
    "forecast_by_sku": "Forecast by SKU",
    "model_evaluation": "Model Evaluation",
}


def _numbered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``row``, its place from 1 in the order of ``key``.

    The rows are sorted into ranges, numbered inside each range, and shifted by
    the rows of the ranges before it, so no task sees the whole table. The
    ranges are stored, since they may fall differently when computed again.
    """
    ranges = cut_lineage(df.repartitionByRange(key).withColumn("range", F.spark_partition_id()))
    so_far = F.sum("rows").over(Window.orderBy("range"))
    before = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("rows")).select(
        "range", (so_far - F.col("rows")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("range").orderBy(key))
    return ranges.join(before, "range").withColumn("row", (F.col("before") + place).cast("int")).drop("range", "before")


def report_cells(sheets: dict[str, DataFrame]) -> DataFrame:
    """The sheets of ``report_tables`` as one table with a row per cell below the headings.

    ``text`` or ``number`` holds the cell, by the type of its column; both are
    null for an empty cell. The summary keeps its order of fields, the purchase
    order its ranks, and the other two are in the order of their SKUs.
    """
    fields = F.array(*[F.lit(field) for field in SUMMARY_FIELDS])
    in_order = {
        "summary": sheets["summary"].withColumn("row", F.array_position(fields, F.col("Field")).cast("int")),
        "purchase_order": sheets["purchase_order"].withColumn("row", F.col("`#`")),
        "forecast_by_sku": _numbered(sheets["forecast_by_sku"], "SKU"),
        "model_evaluation": _numbered(sheets["model_evaluation"], "SKU"),
    }
    tables = []
    for name, sheet in in_order.items():
        cells = []
        for heading, kind in sheets[name].dtypes:
            value, is_text = F.col(f"`{heading}`"), kind == "string"
            text = value if is_text else F.lit(None).cast("string")
            number = F.lit(None).cast("double") if is_text else value.cast("double")
            cells.append(F.struct(F.lit(heading).alias("heading"), text.alias("text"), number.alias("number")))
        tables.append(sheet.select(F.lit(SHEET_TITLES[name]).alias("sheet"), "row", F.inline(F.array(*cells))))
    first, *others = tables
    for table in others:
        first = first.unionByName(table)
    return first


@dataclass
class ReplenishmentResult:
    """The purchase order and everything written alongside it."""

    order: DataFrame
    forecast: ForecastResult
    recipes: DataFrame
    summary: DataFrame
    sheets: dict[str, DataFrame]
    audit: DataFrame | None
    output_dir: str | None


def replenish(
    sales: DataFrame,
    recipes: DataFrame,
    config: RunConfig = RunConfig(),
    fitter: forecasting.Fitter | None = None,
    output_dir: str | None = None,
    generated_at: dt.datetime | None = None,
    audit: DataFrame | None = None,
) -> ReplenishmentResult:
    """Clean sales and recipes to a purchase order, writing the reports when asked.

    With ``output_dir``, the evaluation, weekly forecast and purchase order are
    written there as CSV with a header, plus the run summary and, if given,
    the cleaning audit; every file is overwritten, so a rerun after a stop
    replaces partial output.
    """
    daily = analytics.daily_sku_demand(sales)
    return replenish_daily(daily, recipes, config, fitter, output_dir, generated_at, audit)


def replenish_daily(
    daily: DataFrame,
    recipes: DataFrame,
    config: RunConfig = RunConfig(),
    fitter: forecasting.Fitter | None = None,
    output_dir: str | None = None,
    generated_at: dt.datetime | None = None,
    audit: DataFrame | None = None,
    daily_stored: bool = False,
) -> ReplenishmentResult:
    """``replenish`` from the daily demand series instead of clean lines."""
    fc = run_forecast(daily, config, fitter, daily_stored=daily_stored)
    order = replenishment.purchase_order(fc.weekly, recipes, config.safety_buffer)
    if output_dir:
        # Both are used several times below, so they are computed once and read back.
        order = stored_table(order, os.path.join(output_dir, "purchase_order_table"))
        fc.evaluation = stored_table(fc.evaluation, os.path.join(output_dir, "model_evaluation_table"))
    summary = run_summary(fc.evaluation, order, fc.window, generated_at or dt.datetime.now(), config)
    sheets = report_tables(summary, order, fc.weekly, fc.evaluation, config.safety_buffer)
    if output_dir:
        write_csv(fc.evaluation, os.path.join(output_dir, "model_evaluation"))
        write_csv(fc.weekly, os.path.join(output_dir, "weekly_forecast"))
        write_csv(order, os.path.join(output_dir, "purchase_order"))
        write_csv(summary, os.path.join(output_dir, "run_summary"))
        for name, sheet in sheets.items():
            write_csv(sheet, os.path.join(output_dir, "sheets", name))
        write_table(fc.forecast, os.path.join(output_dir, "daily_forecast"))
        if audit is not None:
            write_csv(audit, os.path.join(output_dir, "cleaning_audit"))
    return ReplenishmentResult(order, fc, recipes, summary, sheets, audit, output_dir)


def replenishment_run(
    raw_sales: DataFrame,
    raw_recipes: DataFrame,
    config: RunConfig = RunConfig(),
    fitter: forecasting.Fitter | None = None,
    output_dir: str | None = None,
    generated_at: dt.datetime | None = None,
) -> ReplenishmentResult:
    """Raw order lines and raw recipes to the ranked weekly purchase order.

    The raw lines are read once: cleaning and the (SKU, day) aggregate run in
    that scan, and the stored aggregate feeds both the daily series and the
    cleaning audit.
    """
    summary = cut_lineage(cleaning.sales_line_summary(raw_sales, config.price_tolerance, config.date_formats))
    daily = analytics.daily_sku_demand_from_summary(summary)
    recipes = cleaning.clean_recipes(raw_recipes)
    audit = cleaning.cleaning_audit(raw_sales, raw_recipes, config.price_tolerance, summary=summary)
    return replenish_daily(daily, recipes, config, fitter, output_dir, generated_at, audit, daily_stored=True)


def mean_forecast_replenishment(sales: DataFrame, recipes: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """The purchase order when every SKU is forecast by its mean daily demand.

    Needs no model and no Python: clean lines, daily series, weekly means,
    recipe join, totals, buffer and rank, all built-in Spark.
    """
    weekly = forecasting.mean_weekly_forecast(analytics.daily_sku_demand(sales), config.horizon)
    return replenishment.purchase_order(weekly, recipes, config.safety_buffer)
