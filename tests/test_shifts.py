"""Lasting changes of a SKU's share of sales. All sales are invented here."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from larder.operators import forecasting, shifts

LAST = dt.date(2024, 12, 31)


def division_cost(y, t, cuts, penalty):
    edges, cost = [0, *cuts, len(y)], penalty * len(cuts)
    for a, b in zip(edges, edges[1:]):
        units, total = y[a:b].sum(), t[a:b].sum()
        cost -= units * np.log(units / total) if units else 0.0
    return cost


def test_cheapest_division_against_all_divisions():
    rng = np.random.default_rng(2)
    for _ in range(150):
        n = int(rng.integers(1, 9))
        y = rng.poisson(rng.choice([0, 2, 30], n)).astype(float)
        t = y + rng.integers(1, 100, n)
        ways = [cuts for size in range(n) for cuts in combinations(range(1, n), size)]
        costs = [round(division_cost(y, t, cuts, 3.0), 7) for cuts in ways]
        # The list runs from few to many and from early to late cuts, so the first of the cheapest is wanted.
        assert tuple(shifts.level_starts(y, t, 3.0)) == ways[costs.index(min(costs))]


def series(spark, rates):
    """Daily sales of SKUs whose rate changes at given days before the last date."""
    rng = np.random.default_rng(7)
    rows = []
    for sku, changes in rates.items():
        for back in range(400):
            rate = next(rate for until, rate in changes if back < until)
            # Everything doubles over the last hundred days, which is no shift of shares.
            if y := rng.poisson(rate * (2 if back < 100 else 1)):
                rows.append((sku, LAST - dt.timedelta(days=back), float(y)))
    return spark.createDataFrame(rows, "sku string, ds date, y double")


def test_planted_shifts_are_found_and_steady_shares_are_not(spark):
    """What one SKU loses another gains, so the shares of the rest stay the same."""
    rates = {
        "steady": [(400, 20)],
        "other": [(400, 30)],
        "fell": [(140, 2), (400, 12)],
        "rose": [(140, 12), (400, 2)],
        "retired": [(70, 0), (400, 4)],
        "successor": [(70, 4), (400, 0)],
    }
    daily = series(spark, rates)
    found = {row.sku: row for row in shifts.demand_shifts(daily, forecasting.route_series(daily), LAST).collect()}
    assert set(found) == {"fell", "rose", "retired"}
    for sku, back in (("fell", 139), ("rose", 139), ("retired", 69)):
        assert abs((found[sku].shift_date - (LAST - dt.timedelta(days=back))).days) <= 7
    assert (found["retired"].share_after, found["retired"].weekly_units_after) == (0, 0)
    assert found["retired"].weekly_units_before == pytest.approx(28, rel=0.3)


def test_weeks_start_on_or_after_the_first_sale(spark):
    rows = [("a", LAST - dt.timedelta(days=back), 1.0) for back in (0, 3, 13, 27)] + [("b", LAST - dt.timedelta(days=26), 1.0)]
    daily = spark.createDataFrame(rows, "sku string, ds date, y double")
    routes = forecasting.route_series(daily, min_history=1)
    weeks = {(row.sku, (LAST - row.week_start).days): (row.y, row.t) for row in shifts.weekly_shares(daily, routes, LAST).collect()}
    # The third week back had no sale at all; "b" first sold a day after its week began.
    assert weeks == {("a", 6): (2, 2), ("a", 13): (1, 1), ("a", 27): (1, 2), ("b", 6): (0, 2), ("b", 13): (0, 1)}
