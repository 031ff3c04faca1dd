"""Ready-to-run jobs: each reads the raw tables of a data folder and returns one result.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds
``order_lines``, ``recipe_lines`` and ``workbook_files`` as parquet, and for the
stock jobs ``stock_on_hand`` and ``supplier_packs``. Jobs that
store tables take an optional ``output_dir``: run again with the same one, they
replace their reports and go on with their streams and loads. Without it they
write to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``). They return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.config import RunConfig
from larder.functions import ISO_DATE
from larder.operators import (
    analytics,
    approximate,
    baskets,
    cleaning,
    cube,
    forecasting,
    lost_skus,
    reconciliation,
    replenishment,
    service_level,
    shifts,
    stock,
    tuning,
)
from larder.plans import intake, runs
from larder.session import cut_lineage, run_dir
from larder.sources import workbooks
from larder.sources.sinks import stored_table, write_csv, write_table
from larder.sources.tables import read_order_lines, read_recipe_lines, read_table, read_workbook_files, table_path
from larder.streaming import alerts, feeds
from larder.streaming.store import KeyedTable

CONFIG = RunConfig()
# The written forms of dates in the tills' exports.
TILL_DATES = (ISO_DATE, "DD-MM-YYYY", "M/D/YYYY")
TWO_WEEK_REPORT = RunConfig(horizon=14, safety_buffer=0.15, min_history=20, date_formats=TILL_DATES)
# Fixed report time, so that ``run_summary`` is reproducible.
REPORT_TIME = dt.datetime(2025, 1, 1, 6, 0)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(read_order_lines(spark, data_dir), CONFIG.price_tolerance)


def _recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_recipes(read_recipe_lines(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_sku_demand(_sales(spark, data_dir))


def _mean_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.mean_weekly_forecast(_daily(spark, data_dir), CONFIG.horizon)


def _forecast_run(
    spark: SparkSession, data_dir: str, config: RunConfig = CONFIG, backtest: bool = True
) -> runs.ForecastResult:
    return runs.run_forecast(_daily(spark, data_dir), config, backtest=backtest)


def _stored_with_counts(result: DataFrame, counts: Observation, out: str, name: str) -> DataFrame:
    """Store a result, and beside it as ``cleaning_audit`` (CSV) what was counted in the same scan."""
    table = stored_table(result, os.path.join(out, name))
    write_csv(cleaning.observed_counts(result.sparkSession, counts), os.path.join(out, "cleaning_audit"))
    return table


# --- Inputs, cleaning and audits ------------------------------------------------


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("order_lines", "recipe_lines")
    return cleaning.input_profile({name: spark.read.parquet(table_path(data_dir, name)) for name in names})


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_order_lines(spark, data_dir), read_recipe_lines(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines with a readable date, stored; the number dropped is ``bad_dates`` in the audit beside them."""
    dropped = Observation("bad_dates")
    raw = read_order_lines(spark, data_dir)
    parsed = cleaning.parse_order_dates(raw, keep_raw="raw_order_date", observation=dropped)
    out = output_dir or run_dir(spark, "parse_order_dates")
    return _stored_with_counts(parsed.select("line_id", "raw_order_date", "order_date"), dropped, out, "order_dates")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_order_lines(spark, data_dir)
    return cleaning.coerce_numeric(raw).select("line_id", "quantity", "unit_price", "total_price")


def filter_valid_quantity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines with a positive quantity, stored; the number dropped is ``bad_quantities`` in the audit beside them."""
    dropped = Observation("bad_quantities")
    numeric = cleaning.coerce_numeric(read_order_lines(spark, data_dir), ("quantity",))
    valid = cleaning.filter_valid_quantity(numeric, observation=dropped).select("line_id", "quantity")
    out = output_dir or run_dir(spark, "filter_valid_quantity")
    return _stored_with_counts(valid, dropped, out, "valid_quantities")


def impute_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_order_lines(spark, data_dir)
    return cleaning.impute_sku(raw, flag="imputed").select("line_id", "sku", "imputed")


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_category(read_order_lines(spark, data_dir)).select("line_id", "category")


def normalize_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_size(read_order_lines(spark, data_dir)).select("line_id", "size")


def repair_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = cleaning.coerce_numeric(read_order_lines(spark, data_dir))
    return cleaning.repair_total_price(raw, CONFIG.price_tolerance, flag="repaired").select(
        "line_id", "total_price", "repaired"
    )


def clean_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the order lines and store them as the clean sales table (overwritten).

    The order-line audit counts are gathered in the same scan and written
    beside the table as ``cleaning_audit`` (CSV).
    """
    audit = Observation("clean_sales_audit")
    lines = cleaning.observed_sales(read_order_lines(spark, data_dir), audit, CONFIG.price_tolerance)
    out = output_dir or run_dir(spark, "clean_sales")
    return _stored_with_counts(cleaning.kept_lines(lines), audit, out, "clean_sales")


def clean_sales_date_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, date_formats: tuple[str, ...] = TILL_DATES
) -> DataFrame:
    """``clean_sales`` with dates read in every listed format; ``date_format`` is the number of the one that fitted."""
    audit = Observation("clean_sales_audit")
    lines = cleaning.observed_sales(read_order_lines(spark, data_dir), audit, CONFIG.price_tolerance, date_formats)
    columns = list(cleaning.CLEAN_SALES_COLUMNS)
    columns.insert(columns.index("order_date") + 1, "date_format")
    out = output_dir or run_dir(spark, "clean_sales_date_formats")
    return _stored_with_counts(lines.filter("kept").select(*columns), audit, out, "clean_sales")


def validate_raw_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store every line cleaned and judged, kept and quarantined lines in folders of their own; return the quarantine.

    One scan gives both: ``cleaning.kept_lines`` of the stored ``lines`` table is the clean sales table.
    """
    lines = cleaning.annotate_sales(read_order_lines(spark, data_dir), CONFIG.price_tolerance)
    path = os.path.join(output_dir or run_dir(spark, "validate_raw_sales"), "lines")
    write_table(lines, path, partition_by=["kept"])
    return cleaning.rejected_lines(spark.read.schema(lines.schema).parquet(path))


def repeated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.repeated_line_audit(read_order_lines(spark, data_dir))


def strip_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.strip_column_names(read_recipe_lines(spark, data_dir))


def fill_recipe_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_recipe_grams(read_recipe_lines(spark, data_dir), flag="filled")


def clean_recipe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_recipe_keys(read_recipe_lines(spark, data_dir))


def clean_recipes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean recipe lines; the filled-weight and distinct-SKU counts are written as ``recipe_audit`` (CSV)."""
    raw = read_recipe_lines(spark, data_dir)
    counts = cleaning.recipe_audit_counts(raw).select("filled_weights", "recipe_skus")
    write_csv(counts, os.path.join(output_dir or run_dir(spark, "clean_recipes"), "recipe_audit"))
    return cleaning.clean_recipes(raw)


# --- Summaries -------------------------------------------------------------------


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_revenue(_sales(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_category(_sales(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_revenue_share(_sales(spark, data_dir))


def monthly_units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_units_by_category(_sales(spark, data_dir))


def units_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.units_by_weekday(_sales(spark, data_dir))


def price_histogram_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_histogram_by_size(_sales(spark, data_dir), CONFIG.histogram_bins)


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_hour_pivot(_sales(spark, data_dir))


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_moving_average(analytics.daily_revenue(_sales(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products(_sales(spark, data_dir), CONFIG.top_products)


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_skus(_daily(spark, data_dir), CONFIG.top_skus)


def daily_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.calendar_features(_daily(spark, data_dir))


def weekly_sku_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_sku_actuals(_daily(spark, data_dir))


def daily_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_order_summary(_sales(spark, data_dir))


def deduplicated_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.deduplicated_daily_demand(_sales(spark, data_dir))


def approx_price_quantiles_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_price_quantiles_by_size(_sales(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_products(_sales(spark, data_dir))


def approx_distinct_skus_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_skus_per_day(_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.sales_cube(_sales(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    return baskets.products_bought_together(_sales(spark, data_dir), min_share)


# --- Forecasting -----------------------------------------------------------------


def forecast_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_window(_daily(spark, data_dir), CONFIG.horizon)


def route_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.route_series(_daily(spark, data_dir), CONFIG.min_history)


def sku_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.sku_lifecycle(_daily(spark, data_dir), CONFIG.horizon, CONFIG.min_history)


def mean_fallback_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    # The last date and the routes both read the series; storing it keeps that to one scan.
    daily = cut_lineage(_daily(spark, data_dir))
    last = forecasting.last_sale_date(daily)
    routes = forecasting.route_series(daily, CONFIG.min_history).filter(F.col("method") == forecasting.FALLBACK)
    return forecasting.mean_fallback_forecast(routes, last, CONFIG.horizon, CONFIG.fallback_band)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    # The series is read twice (routes and rows); storing it keeps that to one scan.
    daily = cut_lineage(_daily(spark, data_dir))
    routes = forecasting.route_series(daily, CONFIG.min_history)
    return forecasting.holdout_split(daily, routes, CONFIG.holdout_days, CONFIG.min_history)


def mean_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mean_weekly(spark, data_dir)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _forecast_run(spark, data_dir, backtest=False)
    return forecasting.seasonal_forecast_rows(fc.model_output).select("sku", "ds", "yhat", "method")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _forecast_run(spark, data_dir, backtest=False)
    return forecasting.seasonal_forecast_rows(fc.model_output).select("sku", "ds", "yhat_lower", "yhat_upper")


def backtest_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_run(spark, data_dir).scores


def forecast_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: RunConfig = CONFIG
) -> DataFrame:
    """Forecast every SKU; evaluation and weekly totals are written alongside."""
    fc = _forecast_run(spark, data_dir, config)
    out = output_dir or run_dir(spark, "forecast_demand")
    write_csv(fc.evaluation, os.path.join(out, "model_evaluation"))
    write_csv(fc.weekly, os.path.join(out, "weekly_forecast"))
    return fc.forecast


def weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_run(spark, data_dir, backtest=False).weekly


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_run(spark, data_dir).evaluation


def overall_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.overall_mape(_forecast_run(spark, data_dir).evaluation)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = cut_lineage(_daily(spark, data_dir))
    routes = forecasting.route_series(daily, CONFIG.min_history)
    return forecasting.rolling_backtest(daily, routes, CONFIG)


def global_anchor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_run(spark, data_dir, RunConfig(anchor="global"), backtest=False).forecast


def zero_filled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily forecast with days without a sale as 0, beside the current forecast."""
    fc = _forecast_run(spark, data_dir, backtest=False)
    return forecasting.zero_filled_forecast(fc.daily, fc.routes, fc.forecast, fc.last_date, CONFIG)


def best_method_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's units per SKU from the method that erred least over the last four weeks."""
    daily = cut_lineage(_daily(spark, data_dir))
    return forecasting.best_method_weekly_forecast(daily, forecasting.last_sale_date(daily), CONFIG)


def global_anchor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _forecast_run(spark, data_dir, RunConfig(anchor="global"))
    split = forecasting.holdout_split(fc.daily, fc.routes, CONFIG.holdout_days, CONFIG.min_history)
    enough = split.groupBy("sku").agg(F.max("has_enough").alias("has_enough"))
    return fc.scores.join(enough, "sku", "left").select(
        "sku", "mape", F.coalesce(F.col("has_enough"), F.lit(False)).alias("scored")
    )


def weekly_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _forecast_run(spark, data_dir, backtest=False)
    return analytics.weekly_actual_vs_forecast(fc.daily, fc.forecast, CONFIG.top_skus)


def ingredient_forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _forecast_run(spark, data_dir, backtest=False)
    return replenishment.ingredient_forecast_daily(fc.forecast, _recipes(spark, data_dir))


def tune_seasonal_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = CONFIG,
    settings: tuple[tuning.Setting, ...] = tuning.SETTINGS,
) -> DataFrame:
    """The seasonal model's settings compared on past weeks; the coming week under the best is written as ``weekly_forecast`` (CSV)."""
    daily = cut_lineage(_daily(spark, data_dir))
    last = forecasting.last_sale_date(daily)
    trials = cut_lineage(tuning.setting_trials(daily, last, settings, config))
    out = output_dir or run_dir(spark, "tune_seasonal_model")
    compared = stored_table(tuning.compared_settings(trials, last, settings), os.path.join(out, "settings"))
    write_csv(tuning.coming_week(trials, compared, last), os.path.join(out, "weekly_forecast"))
    return compared


def demand_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a SKU's share of sales rose or fell for good."""
    daily = cut_lineage(_daily(spark, data_dir))
    routes = forecasting.route_series(daily, CONFIG.min_history)
    return shifts.demand_shifts(daily, routes, forecasting.last_sale_date(daily))


def reconciled_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: RunConfig = CONFIG, weeks: int = 4
) -> DataFrame:
    """Daily forecasts for SKUs, categories and the chain that add up.

    Each level's error over the last ``weeks`` weeks, before and after
    reconciling, is written as ``level_errors`` (CSV).
    """
    series = cut_lineage(reconciliation.sales_series(cut_lineage(reconciliation.sku_day_categories(_sales(spark, data_dir)))))
    last = forecasting.last_sale_date(series)
    cutoffs = [last - dt.timedelta(days=config.horizon * week) for week in range(weeks + 1)]
    base = reconciliation.base_forecasts(series, cutoffs, config)
    out = output_dir or run_dir(spark, "reconciled_forecast")
    forecasts = stored_table(reconciliation.reconciled_forecasts(base), os.path.join(out, "forecasts"))
    past = forecasts.filter(F.col("cutoff") < F.lit(last))
    write_csv(reconciliation.level_errors(past, series), os.path.join(out, "level_errors"))
    return forecasts.filter(F.col("cutoff") == F.lit(last)).select("level", "name", "ds", "base_yhat", "yhat")


# --- Purchase orders ---------------------------------------------------------------


def mean_forecast_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.mean_forecast_replenishment(_sales(spark, data_dir), _recipes(spark, data_dir), CONFIG)


def explode_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.explode_recipes(_mean_weekly(spark, data_dir), _recipes(spark, data_dir))


def skus_without_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.skus_without_recipe(_mean_weekly(spark, data_dir), _recipes(spark, data_dir))


def top_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    order = runs.mean_forecast_replenishment(_sales(spark, data_dir), _recipes(spark, data_dir), CONFIG)
    return replenishment.top_ingredients(order, CONFIG.top_ingredients)


def ingredient_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.ingredient_usage_history(_daily(spark, data_dir), _recipes(spark, data_dir))


def replenishment_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: RunConfig = CONFIG
) -> DataFrame:
    """The full run from raw tables; reports are written under the shared folder."""
    result = runs.replenishment_run(
        read_order_lines(spark, data_dir),
        read_recipe_lines(spark, data_dir),
        config,
        output_dir=output_dir or run_dir(spark, "replenishment_run"),
    )
    return result.order


def configured_replenishment_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = TWO_WEEK_REPORT,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """The full run with the caller's parameters, as the cells of its four report sheets.

    Each sheet is also written with its headings under ``sheets`` in the output folder.
    """
    result = runs.replenishment_run(
        read_order_lines(spark, data_dir),
        read_recipe_lines(spark, data_dir),
        config,
        output_dir=output_dir or run_dir(spark, "configured_replenishment_report"),
        generated_at=generated_at,
    )
    return runs.report_cells(result.sheets)


def ingredient_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days the stock of each ingredient lasts at the coming week's forecast use."""
    use = ingredient_forecast_daily(spark, data_dir)
    return stock.ingredient_stock_cover(use, read_table(spark, data_dir, "stock_on_hand"), CONFIG.horizon)


def stock_aware_purchase_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: RunConfig = CONFIG
) -> DataFrame:
    """Next week's order less the stock on hand, in whole packs; also written as ``stock_aware_order`` (CSV)."""
    out = output_dir or run_dir(spark, "stock_aware_purchase_order")
    result = runs.replenishment_run(
        read_order_lines(spark, data_dir), read_recipe_lines(spark, data_dir), config, output_dir=out
    )
    order = stock.stock_aware_order(
        result.order,
        read_table(spark, data_dir, "stock_on_hand"),
        read_table(spark, data_dir, "supplier_packs"),
        result.forecast.window,
    )
    order = stored_table(order, os.path.join(out, "stock_aware_order_table"))
    write_csv(order, os.path.join(out, "stock_aware_order"))
    return order


def service_level_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: RunConfig = CONFIG, share: float = 0.95
) -> DataFrame:
    """Orders that suffice for ``share`` of the weeks: the coming one, and the past half year's as they would have been.

    Written beside the table: the coming week's order as ``coming_order`` and
    the share of past rows covered, with that of the flat buffer, as
    ``coverage`` (both CSV).
    """
    daily = cut_lineage(_daily(spark, data_dir))
    last = forecasting.last_sale_date(daily)
    orders = service_level.service_level_order(daily, _recipes(spark, data_dir), last, share, buffer=config.safety_buffer)
    out = output_dir or run_dir(spark, "service_level_order")
    orders = stored_table(orders, os.path.join(out, "orders"))
    coming = orders.filter(F.col("covered").isNull()).select("ingredient", "week_start", "expected_grams", "order_grams")
    write_csv(coming.orderBy(F.desc("order_grams"), "ingredient"), os.path.join(out, "coming_order"))
    write_csv(service_level.coverage(orders, config.safety_buffer), os.path.join(out, "coverage"))
    return orders


def recipe_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredients printed on a SKU's tickets that its recipe lacks or gives no weight."""
    # The counts are read twice (per SKU and per ingredient); storing them keeps that to one scan.
    printed = cut_lineage(replenishment.printed_ingredients(_sales(spark, data_dir)))
    return replenishment.recipe_gap_report(printed, _recipes(spark, data_dir))


def missed_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredients that run out in the coming week, and the sales lost if just that one is not delivered."""
    # One scan gives the daily series and the prices.
    per_day = cut_lineage(
        _sales(spark, data_dir)
        .filter(F.col("sku").isNotNull())
        .groupBy("sku", F.col("order_date").alias("ds"))
        .agg(F.sum("quantity").alias("y"), F.sum("total_price").alias("revenue"))
    )
    prices = per_day.groupBy("sku").agg((F.sum("revenue") / F.sum("y")).alias("revenue_per_unit"))
    recipes = _recipes(spark, data_dir)
    fc = runs.run_forecast(per_day.select("sku", "ds", "y"), CONFIG, daily_stored=True, backtest=False)
    run_out = stock.run_out_days(
        replenishment.ingredient_forecast_daily(fc.forecast, recipes), read_table(spark, data_dir, "stock_on_hand"), fc.window
    )
    return stock.missed_delivery_impact(fc.forecast, recipes, prices, cut_lineage(run_out))


def recover_lost_skus(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines whose SKU is missing or padded, with the SKU found for them.

    The daily demand per SKU with these lines under their found SKUs is written as ``daily_demand``.
    """
    lines = lost_skus.lines_with_till_sku(read_order_lines(spark, data_dir))
    units = cut_lineage(lost_skus.product_day_units(lines))
    usual = lost_skus.product_skus(units)
    out = output_dir or run_dir(spark, "recover_lost_skus")
    write_table(lost_skus.recovered_daily_demand(units, usual), os.path.join(out, "daily_demand"))
    found = lost_skus.with_found_sku(lines, usual)
    return found.select("line_id", "order_date", "quantity", F.col("sku").alias("current_sku"), "found_sku")


def order_vs_recent_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: RunConfig = CONFIG
) -> DataFrame:
    """The replenishment run's order beside the last four weeks' mean weekly usage per ingredient."""
    result = runs.replenishment_run(
        read_order_lines(spark, data_dir),
        read_recipe_lines(spark, data_dir),
        config,
        output_dir=output_dir or run_dir(spark, "order_vs_recent_usage"),
    )
    return replenishment.order_vs_recent_usage(result.order, result.forecast.daily, result.recipes)


def replenishment_run_global_anchor(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    result = runs.replenishment_run(
        read_order_lines(spark, data_dir),
        read_recipe_lines(spark, data_dir),
        RunConfig(anchor="global"),
        output_dir=output_dir or run_dir(spark, "replenishment_run_global_anchor"),
    )
    return result.order


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, recipes = _sales(spark, data_dir), _recipes(spark, data_dir)
    return runs.replenish(sales, recipes, CONFIG, generated_at=REPORT_TIME).summary


# --- Workbooks ---------------------------------------------------------------------


def _scan_workbooks_listing_unreadable(
    spark: SparkSession, data_dir: str, out: str, columns: list[str], prefix: str
) -> DataFrame:
    """Decode the matching workbooks once, list unreadable files apart, return the readable rows.

    The decoded rows are stored first, so the Python decoding runs once for
    both outputs; ``unreadable_files`` (path, error) is written beside them.
    """
    decoded_path = os.path.join(out, "decoded")
    write_table(workbooks.decode_workbooks(read_workbook_files(spark, data_dir), columns, prefix), decoded_path)
    decoded = spark.read.parquet(decoded_path)
    write_table(workbooks.unreadable_workbooks(decoded), os.path.join(out, "unreadable_files"))
    return decoded.filter(F.col("error").isNull()).drop("error")


def scan_sales_workbooks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or run_dir(spark, "scan_sales_workbooks")
    return _scan_workbooks_listing_unreadable(spark, data_dir, out, workbooks.SALES_WORKBOOK_COLUMNS, workbooks.SALES_PREFIX)


def scan_recipe_workbook(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or run_dir(spark, "scan_recipe_workbook")
    return _scan_workbooks_listing_unreadable(spark, data_dir, out, workbooks.RECIPE_WORKBOOK_COLUMNS, workbooks.RECIPE_PREFIX)


def ingest_sales_workbooks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Spreadsheet exports to the clean lines table, appended per new file."""
    return intake.ingest_sales_workbooks(read_workbook_files(spark, data_dir), output_dir or run_dir(spark, "ingest_sales_workbooks"))


def ingest_recipe_workbook(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return intake.ingest_recipe_workbook(read_workbook_files(spark, data_dir), output_dir or run_dir(spark, "ingest_recipe_workbook"))


def replenishment_run_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: RunConfig = CONFIG
) -> DataFrame:
    return intake.replenishment_run_from_workbooks(
        read_workbook_files(spark, data_dir),
        output_dir or run_dir(spark, "replenishment_run_from_workbooks"),
        config,
    )


def run_from_workbook_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: RunConfig = CONFIG
) -> DataFrame:
    """The whole project on a folder of spreadsheet files: reports and clean tables in ``output_dir``, one row per file back.

    Unlike the other jobs, this one reads no tables: ``data_dir`` is the folder
    that holds ``exports/sales`` and ``exports/recipes``.
    """
    files = workbooks.read_workbook_folder(spark, data_dir)
    return intake.run_from_workbook_files(files, output_dir or run_dir(spark, "run_from_workbook_folder"), config)


# --- Live feed ----------------------------------------------------------------------


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.order_line_stream(spark, data_dir, file_pattern="order_lines*.parquet")


def streaming_daily_demand(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    table = feeds.run_daily_demand_stream(_feed(spark, data_dir), output_dir or run_dir(spark, "streaming_daily_demand"))
    return table.current()


def streaming_daily_revenue(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    table = feeds.run_daily_revenue_stream(_feed(spark, data_dir), output_dir or run_dir(spark, "streaming_daily_revenue"))
    return table.current().select("order_date", F.col("revenue").cast("double").alias("revenue"))


def streaming_clean_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    clean_dir, _ = feeds.run_clean_sales_stream(_feed(spark, data_dir), output_dir or run_dir(spark, "streaming_clean_sales"))
    return spark.read.parquet(clean_dir).drop("batch")


def streaming_stock_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingredients of which sales since a stock count have used up nine tenths, as the live feed shows it."""
    levels = stock.stock_levels(read_table(spark, data_dir, "stock_on_hand"))
    out = output_dir or run_dir(spark, "streaming_stock_alerts")
    return alerts.run_stock_alert_stream(_feed(spark, data_dir), _recipes(spark, data_dir), levels, out).current()


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.late_lines(_sales(spark, data_dir))


def daily_demand_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    table = KeyedTable(
        spark, os.path.join(output_dir or run_dir(spark, "daily_demand_upsert"), "daily_demand"), feeds.DEMAND_SCHEMA, ["sku", "ds"], "y"
    )
    sales = _sales(spark, data_dir)
    feeds.upsert_daily_demand(table, sales)
    return table.current()
