"""Routing, horizons, hold-out scoring and fallbacks of the forecast run."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.config import RunConfig
from larder.operators import analytics, forecasting
from larder.operators.model import fit_seasonal
from larder.plans.runs import run_forecast

L = dt.date(2015, 3, 31)


def series(sku, days, gap, y=2.0, drop=None):
    end = L - dt.timedelta(days=gap)
    rows = [(sku, end - dt.timedelta(days=i), y) for i in range(days)]
    return [r for r in rows if r[1] != drop]


@pytest.fixture(scope="module")
def shapes(spark):
    rows = (
        series("dense", 60, 0)
        + series("lag3", 60, 3)
        + series("stale", 60, 7)
        + series("hole", 60, 0, drop=L - dt.timedelta(days=7))
        + series("n27", 27, 0)
        + series("n26", 26, 0)
        + series("n20", 20, 0)
        + series("n19", 19, 0)
        + [("tiny", L - dt.timedelta(days=31), 1.0), ("tiny", L - dt.timedelta(days=30), 2.0)]
    )
    return spark.createDataFrame(rows, "sku string, ds date, y double")


@pytest.fixture(scope="module")
def result(shapes):
    return run_forecast(shapes, RunConfig())


def test_rows_per_sku_follow_the_series_anchor(result):
    rows = dict(result.forecast.groupBy("sku").count().collect())
    assert rows == {"dense": 7, "lag3": 4, "hole": 7, "n27": 7, "n26": 7, "n20": 7, "n19": 7, "tiny": 7}
    assert result.forecast.filter(F.col("ds") <= F.lit(L)).count() == 0


def test_methods_and_scores(result):
    ev = {r.sku: (r.method, r.mape) for r in result.evaluation.collect()}
    assert {k for k, v in ev.items() if v[0] == "seasonal"} == {"dense", "lag3", "stale", "hole", "n27", "n26", "n20"}
    assert {k for k, v in ev.items() if v[1] is not None} == {"dense", "lag3", "stale", "n27"}
    assert ev["dense"][1] < 0.01


def test_weekly_totals(result):
    weekly = dict(result.weekly.collect())
    assert weekly["dense"] == 14 and weekly["n19"] == 14
    assert weekly["tiny"] == 10  # 7 x 1.5 = 10.5 rounds half to even
    assert "stale" not in weekly


def test_fallback_band(result):
    tiny = result.forecast.filter("sku = 'tiny'").first()
    assert (tiny.yhat, tiny.yhat_lower, tiny.yhat_upper) == pytest.approx((1.5, 1.05, 1.95))
    assert tiny.method == "mean_fallback"


def test_failed_fit_falls_back_for_that_sku_only(shapes):
    def fitter(sku, days, y, config):
        if sku == "dense":
            raise RuntimeError("fit failed")
        return fit_seasonal(days, y)

    fc = run_forecast(shapes, RunConfig(), fitter=fitter)
    dense = fc.forecast.filter("sku = 'dense'").collect()
    assert len(dense) == 7 and {r.method for r in dense} == {"mean_fallback"}
    ev = fc.evaluation.filter("sku = 'dense'").first()
    assert ev.method == "mean_fallback" and ev.mape is None
    assert fc.evaluation.filter("sku = 'n27'").first().method == "seasonal"


def test_global_anchor_gives_every_sku_the_common_week(shapes):
    fc = run_forecast(shapes, RunConfig(anchor="global"))
    rows = dict(fc.forecast.groupBy("sku").count().collect())
    assert set(rows.values()) == {7} and len(rows) == 9
    scored = {r.sku for r in fc.scores.collect() if r.mape is not None}
    assert scored == {"dense", "lag3", "stale", "hole", "n27"}


def test_mape_clips_negative_predictions(spark):
    actuals = spark.createDataFrame([("a", dt.date(2020, 1, 1), 2.0), ("a", dt.date(2020, 1, 2), 4.0)], "sku string, ds date, y double")
    preds = spark.createDataFrame([("a", dt.date(2020, 1, 1), 3.0), ("a", dt.date(2020, 1, 2), -1.0)], "sku string, ds date, yhat double")
    assert forecasting.mape_by_sku(actuals, preds).first().mape == pytest.approx(0.75)
    missing = forecasting.mape_by_sku(actuals, preds.limit(1))
    assert missing.first().mape is None


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    start = dt.date(2023, 1, 1)
    rows = [
        (f"s{k}", start + dt.timedelta(days=t), float(10 + 3 * np.sin(2 * np.pi * t / 7) + rng.normal()))
        for k in range(12)
        for t in range(120)
    ]
    daily = spark.createDataFrame(rows, "sku string, ds date, y double")
    a = run_forecast(daily, RunConfig(), checkpoint=False).forecast.orderBy("sku", "ds").collect()
    b = run_forecast(daily.repartition(5).orderBy(F.rand(1)), RunConfig(), checkpoint=False).forecast.orderBy("sku", "ds").collect()
    assert a == b


def test_forecast_window_label(spark, shapes):
    w = forecasting.forecast_window(shapes).first()
    assert w.period_label == "2015-04-01  to  2015-04-07"


def test_calendar_features_iso_week(spark):
    df = spark.createDataFrame([("a", dt.date(2016, 1, 3), 1.0)], "sku string, ds date, y double")
    r = analytics.calendar_features(df).first()
    assert (r.weekday, r.month, r.week) == (6, 1, 53)


def test_sku_lifecycle_forecast_days(spark):
    start = dt.date(2015, 1, 1)
    rows = [("steady", start + dt.timedelta(days=i), 1.0) for i in range(30)]
    rows += [("stale", start + dt.timedelta(days=i), 1.0) for i in range(25)]
    rows += [("gone", start + dt.timedelta(days=i), 1.0) for i in range(20)]
    rows += [("rare", start + dt.timedelta(days=3), 2.0)]
    daily = spark.createDataFrame(rows, "sku string, ds date, y double")
    got = {r.sku: r for r in forecasting.sku_lifecycle(daily, horizon=7, min_history=20).collect()}
    assert (got["steady"].days_since_last_sale, got["steady"].forecast_days) == (0, 7)
    assert (got["stale"].days_since_last_sale, got["stale"].forecast_days) == (5, 2)
    assert (got["gone"].days_since_last_sale, got["gone"].forecast_days, got["gone"].method) == (10, 0, "seasonal")
    assert (got["rare"].method, got["rare"].forecast_days, got["rare"].span_days) == ("mean_fallback", 7, 1)
    assert got["steady"].span_days == 30 and got["steady"].first_sale == start


class _MeanModel:
    def __init__(self, level):
        self.level = level

    def predict(self, days):
        return np.full(len(days), self.level)


def _mean_fitter(sku, days, y, config):
    if sku == "broken":
        raise RuntimeError("fit failed")
    return _MeanModel(float(np.mean(y)))


def test_rolling_backtest_cutoffs_and_values(spark):
    start = dt.date(2015, 1, 1)
    # Invented series: 'ramp' sells 1, 2, 3, ... units a day; 'short' has too little history.
    rows = [("ramp", start + dt.timedelta(days=i), float(i + 1)) for i in range(40)]
    rows += [("broken", start + dt.timedelta(days=i), 1.0) for i in range(40)]
    rows += [("short", start + dt.timedelta(days=i), 1.0) for i in range(28)]
    daily = spark.createDataFrame(rows, "sku string, ds date, y double")
    routes = forecasting.route_series(daily, 20)
    got = forecasting.rolling_backtest(daily, routes, RunConfig(), cutoffs=4, fitter=_mean_fitter, partitions=4)
    ramp = {r.cutoff: r for r in got.filter("sku = 'ramp'").collect()}
    # Last day is day 39; cutoffs at 32, 25, 18 (too short: 19 training days) and 11 (too short).
    assert sorted(ramp) == [start + dt.timedelta(days=25), start + dt.timedelta(days=32)]
    week = ramp[start + dt.timedelta(days=25)]
    level = np.mean(np.arange(1, 27))
    actual = np.arange(27, 34, dtype=float)
    assert week.days_scored == 7 and week.actual_units == actual.sum()
    assert week.forecast_units == pytest.approx(7 * level)
    assert week.mape == pytest.approx(np.mean(np.abs(actual - level) / actual))
    assert week.week_error == pytest.approx(abs(7 * level - actual.sum()) / actual.sum())
    # The mean of a rising series lags it, so the forecast is too low.
    assert week.week_bias == pytest.approx((7 * level - actual.sum()) / actual.sum()) and week.week_bias < 0
    broken = got.filter("sku = 'broken'").collect()
    assert len(broken) == 2 and all(r.mape is None and r.forecast_units is None for r in broken)
    # Last day 27: only the cutoff at day 20 leaves 20 training days.
    assert [r.cutoff for r in got.filter("sku = 'short'").collect()] == [start + dt.timedelta(days=20)]


def test_rolling_backtest_sees_no_day_after_its_cutoff(spark):
    start = dt.date(2015, 1, 1)
    base = [("s", start + dt.timedelta(days=i), 1.0 + (i % 7)) for i in range(60)]
    changed = [(s, d, y * 10 if d > start + dt.timedelta(days=52) else y) for s, d, y in base]
    outputs = []
    for rows in (base, changed):
        daily = spark.createDataFrame(rows, "sku string, ds date, y double")
        got = forecasting.rolling_backtest(daily, forecasting.route_series(daily, 20), RunConfig(), cutoffs=3)
        outputs.append({r.cutoff: r.forecast_units for r in got.collect()})
    cutoff = start + dt.timedelta(days=52)
    assert outputs[0][cutoff] == pytest.approx(outputs[1][cutoff])
    assert outputs[0][start + dt.timedelta(days=45)] == pytest.approx(outputs[1][start + dt.timedelta(days=45)])


def test_rolling_backtest_of_a_noise_free_weekly_pattern_is_accurate(spark):
    start = dt.date(2015, 1, 1)
    pattern = [10.0, 12.0, 11.0, 14.0, 20.0, 26.0, 18.0]
    rows = [("w", start + dt.timedelta(days=i), pattern[(start + dt.timedelta(days=i)).weekday()]) for i in range(400)]
    daily = spark.createDataFrame(rows, "sku string, ds date, y double")
    got = forecasting.rolling_backtest(daily, forecasting.route_series(daily, 20), RunConfig(), cutoffs=4).collect()
    assert len(got) == 4
    assert max(r.mape for r in got) < 0.05


def test_rolling_backtest_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(5)
    start = dt.date(2023, 1, 1)
    rows = [
        (f"s{k}", start + dt.timedelta(days=t), float(8 + 2 * np.cos(2 * np.pi * t / 7) + rng.normal()))
        for k in range(6)
        for t in range(90)
        if rng.random() > 0.2
    ]
    daily = spark.createDataFrame(rows, "sku string, ds date, y double")
    shuffled = daily.repartition(7).orderBy(F.rand(2))

    def scores(frame, partitions):
        routes = forecasting.route_series(frame, 20)
        result = forecasting.rolling_backtest(frame, routes, RunConfig(), cutoffs=3, partitions=partitions)
        return result.orderBy("sku", "cutoff").collect()

    a, b = scores(daily, 2), scores(shuffled, 9)
    assert [(r.sku, r.cutoff, r.days_scored) for r in a] == [(r.sku, r.cutoff, r.days_scored) for r in b]
    for x, y in zip(a, b):
        # Sums within a group may be added in another order; values agree to rounding.
        for field in ("actual_units", "forecast_units", "mape", "week_error", "week_bias"):
            assert x[field] == pytest.approx(y[field], rel=1e-12, abs=1e-12)


def _series(spark, rows):
    return spark.createDataFrame(rows, "sku string, ds date, y double")


def test_days_without_a_sale_count_as_zero(spark):
    start = dt.date(2023, 1, 1)
    regular = [("slow", start + dt.timedelta(days=2 * i), 5.0) for i in range(365)]
    last = regular[-1][1]
    short = [("new", last - dt.timedelta(days=3), 4.0), ("new", last, 2.0)]
    daily = _series(spark, regular + short)
    assert forecasting.zero_filled(daily).filter("sku = 'new'").orderBy("ds").toPandas()["y"].tolist() == [4.0, 0.0, 0.0, 2.0]
    fc = run_forecast(daily, RunConfig(), backtest=False)
    got = forecasting.zero_filled_forecast(fc.daily, fc.routes, fc.forecast, fc.last_date).toPandas()
    assert len(got) == fc.forecast.count() == 14
    slow, new = got[got["sku"] == "slow"], got[got["sku"] == "new"]
    assert abs(slow["yhat"].sum() - 17.5) < 1.75 and abs(slow["current_yhat"].sum() - 35) < 3.5
    assert (new["yhat"] == 1.5).all() and (new["current_yhat"] == 3.0).all()
    assert (new["yhat_lower"] == 1.5 * 0.7).all() and (new["yhat_upper"] == 1.5 * 1.3).all()


def test_best_method_by_hand(spark):
    last = dt.date(2024, 12, 31)
    every_fourteen = [("rare", last - dt.timedelta(days=14 * i), 7.0) for i in range(10)]
    daily_seller = [("steady", last - dt.timedelta(days=i), 2.0) for i in range(60)]
    first_week = [("fresh", last, 3.0)]
    daily = _series(spark, every_fourteen + daily_seller + first_week)
    got = {row["sku"]: row for row in forecasting.best_method_weekly_forecast(daily, last, fitter=_mean_fitter).collect()}
    steady, rare, fresh = got["steady"], got["rare"], got["fresh"]
    assert (steady["weeks_scored"], steady["method"], steady["predicted_qty_week"]) == (4, "sold_mean", 14)
    assert steady["sold_mean_error"] == steady["calendar_mean_error"] == steady["seasonal_error"] == 0.0
    # 49 a week when means count days sold only; 7 or 0 were sold.
    assert rare["sold_mean_error"] == 2 * 42 + 2 * 49 and rare["seasonal_error"] is None
    assert rare["method"] == "calendar_mean" and rare["predicted_qty_week"] == round(7 * 70 / 127)
    assert tuple(fresh)[1:] == (0, None, None, None, "sold_mean", 21)


def test_one_fit_per_series_without_backtest(shapes):
    fc = run_forecast(shapes, RunConfig(), backtest=False)
    both = run_forecast(shapes, RunConfig())
    assert fc.model_output.filter("kind = 'backtest'").count() == 0
    assert sorted(fc.forecast.collect()) == sorted(both.forecast.collect())
