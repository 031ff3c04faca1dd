"""Orders for a share of weeks. All sales are invented here."""

import datetime as dt

import numpy as np
import pytest

from larder.operators import service_level

LAST = dt.date(2024, 12, 31)
RECIPES = [("a", "Flour", 100.0), ("a", "Flour", 20.0), ("b", "Flour", 50.0), ("b", "Salt", 1.0), ("unsold", "Yeast", 5.0)]


@pytest.fixture(scope="module")
def recipes(spark):
    return spark.createDataFrame(RECIPES, "sku string, ingredient string, grams double")


def daily(spark, rows):
    rows = [(sku, LAST - dt.timedelta(days=back), float(y)) for sku, back, y in rows]
    return spark.createDataFrame(rows, "sku string, ds date, y double")


def test_weekly_forecasts_worked_by_hand(spark):
    rows = daily(spark, [("a", 0, 3), ("a", 6, 4), ("a", 7, 14), ("a", 30, 10)])
    found = {row.week: row for row in service_level.weekly_units(rows, LAST).collect()}
    assert {week: row.units for week, row in found.items()} == {0: 0, -1: 7, -2: 14, -3: 0, -4: 0, -5: 10}
    assert found[0].week_start == dt.date(2025, 1, 1)
    assert found[-5].forecast is None
    # The first sale was 31 days before the coming week and 3 before the second.
    assert found[0].forecast == pytest.approx(31 * 7 / 31)
    assert found[-4].forecast == pytest.approx(10 * 7 / 3)


def test_steady_use_is_covered_in_the_chosen_share_of_weeks(spark, recipes):
    rng = np.random.default_rng(5)
    sales = [(sku, back, rng.poisson(6)) for sku in "ab" for back in range(26 * 7 + 365)]
    for n in range(25):
        sales += [(f"s{n}", back, rng.poisson(6)) for back in range(26 * 7 + 365)]
    many = spark.createDataFrame([(f"s{n}", f"i{n}", 10.0) for n in range(25)] + RECIPES, "sku string, ingredient string, grams double")
    orders = service_level.service_level_order(daily(spark, sales), many, LAST)
    assert 0.90 <= service_level.coverage(orders).first().covered_share <= 0.99
    assert orders.filter("covered is null").count() == 27


def test_no_later_sale_changes_an_order(spark, recipes):
    rng = np.random.default_rng(6)
    rows = [(sku, back, rng.poisson(4) + 1) for sku in "ab" for back in range(0, 500, 2)]
    changed = [(sku, back, y + 50 * (back < 28)) for sku, back, y in rows]
    found = [
        {
            (row.ingredient, row.week_start): (row.expected_grams, row.order_grams)
            for row in service_level.service_level_order(daily(spark, sales), recipes, LAST).collect()
            if row.week_start <= LAST - dt.timedelta(days=27)
        }
        for sales in (rows, changed)
    ]
    assert found[0] == found[1]
    assert found[0]
    assert {name for name, _ in found[0]} == {"Flour", "Salt"}


def test_new_ingredients_get_at_least_the_flat_buffer(spark, recipes):
    orders = service_level.service_level_order(daily(spark, [("b", 20, 7)]), recipes, LAST).collect()
    coming = next(row for row in orders if row.covered is None and row.ingredient == "Salt")
    assert coming.expected_grams == pytest.approx(7 * 7 / 21)
    assert coming.order_grams >= 1.1 * coming.expected_grams - 1e-9
