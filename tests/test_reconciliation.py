"""Forecasts that add up. All sales are invented here."""

import datetime as dt

import numpy as np
import pytest

from larder.config import RunConfig
from larder.operators import reconciliation as rec

LAST = dt.date(2024, 12, 31)


def cost(values, base, units, parent, upper, upper_units):
    sums = np.bincount(parent, values, minlength=len(upper) - 1)
    above = np.append(sums, sums.sum())
    return np.sum((values - base) ** 2 / units) + np.sum((above - upper) ** 2 / upper_units)


def test_no_other_values_cost_less():
    """A minimum of this convex cost has no cheaper point near it in any direction that stays at or above 0."""
    rng = np.random.default_rng(3)
    for _ in range(200):
        skus, categories = rng.integers(1, 12), rng.integers(1, 4)
        parent = rng.integers(0, categories, skus)
        units = rng.uniform(0.1, 100, skus)
        base = np.maximum(rng.normal(2, 4, skus), 0)
        upper = np.maximum(rng.normal(3, 8, categories + 1), 0)
        upper_units = np.append(np.bincount(parent, units, minlength=categories) + 0.01, units.sum())
        problem = base, units, parent, upper, upper_units
        values = rec.reconciled(*problem)
        best = cost(values, *problem)
        assert values.min() >= 0
        for size in (1e-3, 0.1, 2):
            for _ in range(30):
                other = np.maximum(values + rng.normal(0, size, skus) * (rng.random(skus) < 0.5), 0)
                assert cost(other, *problem) >= best - 1e-9


@pytest.fixture(scope="module")
def series(spark):
    rng = np.random.default_rng(4)
    rows = []
    for sku, category, rate, step in [("a", "X", 9, 1), ("b", "X", 2, 3), ("c", "Y", 5, 1), ("d", "Y", 1, 40)]:
        rows += [(sku, LAST - dt.timedelta(days=back), category, 1.0 + rng.poisson(rate)) for back in range(0, 300, step)]
    rows.append(("a", LAST, "W", 1.0))
    sold = spark.createDataFrame(rows, "sku string, ds date, category string, y double")
    return rec.sales_series(sold)


def test_series_of_every_level(series):
    found = {(row.level, row.name): (row.parent, row.y) for row in series.groupBy("level", "name", "parent").agg({"y": "sum"}).withColumnRenamed("sum(y)", "y").collect()}
    assert {key: parent for key, (parent, _) in found.items() if key[0] != "sku"} == {
        ("category", "X"): "total",
        ("category", "Y"): "total",
        ("total", "total"): None,
    }
    assert found["category", "X"][1] == found["sku", "a"][1] + found["sku", "b"][1]


def test_reconciled_forecasts_add_up(series):
    base = rec.base_forecasts(series, [LAST, LAST - dt.timedelta(days=7)], RunConfig())
    forecasts = rec.reconciled_forecasts(base)
    found = forecasts.toPandas()
    assert len(found) == 2 * 7 * 7
    for _, day in found.groupby(["cutoff", "ds"]):
        values = day.set_index(["level", "name"])["yhat"]
        assert values.min() >= 0
        assert values["category", "X"] == pytest.approx(values["sku", "a"] + values["sku", "b"])
        assert values["total", "total"] == pytest.approx(values["category"].sum())
    # The rare SKU gets its mean, days without a sale included.
    rare = found[(found["name"] == "d") & (found["cutoff"] == LAST)]
    assert rare["base_yhat"].iloc[0] == pytest.approx(rare["units"].iloc[0] / 281)
    errors = {row.level: row for row in rec.level_errors(forecasts.filter(f"cutoff < date'{LAST}'"), series).collect()}
    assert set(errors) == {"sku", "category", "total"}
    assert all(0 < row.error_after < 1.5 for row in errors.values())
