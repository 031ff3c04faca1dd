"""Settings of the seasonal model compared on past weeks. All sales are invented here."""

import datetime as dt

import numpy as np
import pytest

from larder.operators import tuning

LAST = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def trials(spark):
    rng = np.random.default_rng(1)
    rows = [("steady", LAST - dt.timedelta(days=back), 5.0 + rng.poisson(3)) for back in range(300)]
    rows += [("rare", LAST - dt.timedelta(days=back), 2.0) for back in (0, 40, 80)]
    daily = spark.createDataFrame(rows, "sku string, ds date, y double")
    return tuning.setting_trials(daily, LAST)


def test_each_setting_is_scored_on_four_past_weeks(trials):
    rows = tuning.compared_settings(trials, LAST).collect()
    assert {(row.changepoint_scale, row.yearly) for row in rows} == {(s.changepoint_scale, s.yearly) for s in tuning.SETTINGS}
    assert {row.forecasts for row in rows} == {4}
    assert len({row.actual_units for row in rows}) == 1
    best = [row for row in rows if row.best]
    assert len(best) == 1
    assert round(best[0].error, 6) == min(round(row.error, 6) for row in rows) < 0.3


def test_coming_week_covers_every_sku(trials):
    compared = tuning.compared_settings(trials, LAST)
    coming = {row.sku: row.predicted_qty_week for row in tuning.coming_week(trials, compared, LAST).collect()}
    assert coming["rare"] == 14
    assert coming["steady"] == pytest.approx(56, abs=9)


def test_ties_go_to_the_standard(spark):
    rows = [("a", LAST - dt.timedelta(days=7), s.changepoint_scale, s.yearly, 5.0, 4.0) for s in tuning.SETTINGS]
    trials = spark.createDataFrame(rows, tuning.TRIAL_SCHEMA)
    best = tuning.compared_settings(trials, LAST).filter("best").first()
    assert (best.changepoint_scale, best.yearly, best.error) == (0.1, True, 0.25)
    nothing = tuning.compared_settings(trials.limit(0), LAST).collect()
    assert {(row.forecasts, row.error) for row in nothing} == {(0, None)}
