"""Composed runs checked against brute-force recomputation in pandas, and the approximate summaries
against exact answers within their stated error."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.config import RunConfig
from larder.operators import analytics, approximate, cleaning, forecasting, replenishment
from larder.plans import runs
from larder.sources.tables import read_order_lines, read_recipe_lines

REPORT_TIME = dt.datetime(2025, 1, 1, 6, 0)


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run"))
    result = runs.replenishment_run(
        read_order_lines(spark, sf001), read_recipe_lines(spark, sf001), RunConfig(), output_dir=out, generated_at=REPORT_TIME
    )
    return result


def test_purchase_order_equals_pandas_recomputation(run):
    weekly = run.forecast.weekly.toPandas()
    recipes = run.recipes.toPandas()
    usage = weekly.merge(recipes, on="sku")
    usage["total"] = usage["predicted_qty_week"] * usage["grams"]
    want = usage.groupby("ingredient")["total"].sum()
    got = run.order.toPandas().set_index("ingredient")
    assert sorted(got.index) == sorted(want.index)
    assert np.allclose(got.loc[want.index, "required_grams"], want.to_numpy(), rtol=1e-9, atol=1e-6)
    assert np.array_equal(got["with_buffer_grams"].to_numpy(), np.rint(got["required_grams"].to_numpy() * 1.1))
    ranked = got.sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert ranked["with_buffer_grams"].is_monotonic_decreasing


def test_run_summary_agrees_with_the_tables(run):
    fields = dict(run.summary.select("field", "value").collect())
    ev = run.forecast.evaluation.toPandas()
    assert fields["Report Generated"] == "2025-01-01 06:00"
    assert int(fields["Total SKUs Modelled"]) == len(ev)
    assert int(fields["Seasonal Models"]) == int((ev["method"] == "seasonal").sum())
    assert int(fields["Mean-Fallback Models"]) == int((ev["method"] == "mean_fallback").sum())
    assert int(fields["Total Ingredients"]) == run.order.count()
    mapes = ev["mape"].dropna()
    expected = "N/A" if mapes.empty else f"{mapes.mean() * 100:.2f}%"
    assert fields["Overall MAPE (%)"] == expected
    assert fields["Safety Buffer Applied"] == "10%"


def test_reports_round_trip(spark, run):
    order = spark.read.option("header", True).option("inferSchema", True).csv(
        os.path.join(run.output_dir, "purchase_order")
    )
    assert order.count() == run.order.count()
    written = {r.ingredient: r.with_buffer_grams for r in order.collect()}
    assert written == {r.ingredient: r.with_buffer_grams for r in run.order.collect()}
    audit = spark.read.option("header", True).csv(os.path.join(run.output_dir, "cleaning_audit"))
    assert {(r.metric, int(r.value)) for r in audit.collect()} == {tuple(r) for r in run.audit.collect()}


def test_ingredient_forecast_daily_equals_pandas(run):
    forecast = run.forecast.forecast.toPandas()
    recipes = run.recipes.toPandas()
    joined = forecast.merge(recipes, on="sku")
    joined["g"] = joined["yhat"] * joined["grams"]
    want = joined.groupby(["ds", "ingredient"])["g"].sum()
    got = replenishment.ingredient_forecast_daily(run.forecast.forecast, run.recipes).toPandas()
    got = got.set_index(["ds", "ingredient"])["grams_forecast"]
    assert len(got) == len(want)
    assert np.allclose(got.loc[want.index].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-9)


def test_weekly_actual_vs_forecast_sums(run):
    got = analytics.weekly_actual_vs_forecast(run.forecast.daily, run.forecast.forecast, 6).toPandas()
    top = [r.sku for r in analytics.top_skus(run.forecast.daily, 6).collect()]
    assert set(got["sku"]) <= set(top)
    daily = run.forecast.daily.toPandas()
    forecast = run.forecast.forecast.toPandas()
    for sku in top:
        actual = got[(got.sku == sku) & (got.series == "actual")]
        assert actual["units"].sum() == pytest.approx(daily.loc[daily.sku == sku, "y"].sum())
        weeks = pd.to_datetime(actual["week_end"])
        assert (weeks.dt.dayofweek == 6).all() and weeks.is_unique
        assert len(weeks) == (weeks.max() - weeks.min()).days // 7 + 1
        predicted = got[(got.sku == sku) & (got.series == "forecast")]
        assert predicted["units"].sum() == pytest.approx(forecast.loc[forecast.sku == sku, "yhat"].sum())


@pytest.fixture(scope="module")
def clean_sf001(spark, sf001):
    return cleaning.clean_sales(read_order_lines(spark, sf001))


def test_approx_price_quantiles_within_rank_error(clean_sf001):
    got = approximate.approx_price_quantiles_by_size(clean_sf001, accuracy=1000).toPandas().set_index("size")
    prices = clean_sf001.filter(F.col("unit_price").isNotNull()).select("size", "unit_price").toPandas()
    for size, row in got.iterrows():
        x = np.sort(prices.loc[prices["size"] == size, "unit_price"].to_numpy())
        n = len(x)
        assert row["line_count"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            below = np.searchsorted(x, row[col], side="left")
            upto = np.searchsorted(x, row[col], side="right")
            slack = n / 1000 + 1
            assert below - slack <= q * n <= upto + slack


def test_approx_distinct_skus_per_day_close_to_exact(clean_sf001):
    got = approximate.approx_distinct_skus_per_day(clean_sf001).toPandas().set_index("order_date")["distinct_skus"]
    lines = clean_sf001.filter(F.col("sku").isNotNull()).select("order_date", "sku").toPandas()
    exact = lines.groupby("order_date")["sku"].nunique()
    assert sorted(got.index) == sorted(exact.index)
    error = (got.loc[exact.index] - exact).abs()
    assert (error <= np.maximum(1, 0.05 * exact)).all()


def test_seasonal_rows_carry_bounds_around_the_forecast(run):
    rows = forecasting.seasonal_forecast_rows(run.forecast.model_output).toPandas()
    assert (rows["yhat_lower"] <= rows["yhat"] + 1e-9).all()
    assert (rows["yhat"] >= 0).all() and (rows["yhat_lower"] >= 0).all()
    # The forecast and lower bound are floored at 0, the upper bound is not: where the whole
    # interval lies below 0 the forecast is 0 and the upper bound stays negative.
    below = rows["yhat_upper"] < 0
    assert (rows.loc[below, "yhat"] == 0).all()
    assert (rows.loc[~below, "yhat"] <= rows.loc[~below, "yhat_upper"] + 1e-9).all()


def test_order_vs_recent_usage_equals_pandas(run):
    got = replenishment.order_vs_recent_usage(run.order, run.forecast.daily, run.recipes, weeks=4).toPandas()
    daily = run.forecast.daily.toPandas()
    daily["ds"] = pd.to_datetime(daily["ds"])
    recent = daily[daily["ds"] > daily["ds"].max() - pd.Timedelta(days=28)]
    usage = recent.merge(run.recipes.toPandas(), on="sku")
    mean_weekly = (usage["y"] * usage["grams"]).groupby(usage["ingredient"]).sum() / 4
    assert len(got) == run.order.count()
    for row in got.itertuples():
        want = mean_weekly.get(row.ingredient, 0.0)
        assert row.mean_weekly_grams == pytest.approx(want, rel=1e-9, abs=1e-9)
        if want:
            assert row.order_to_usage == pytest.approx(row.with_buffer_grams / want)
        else:
            assert pd.isna(row.order_to_usage)
