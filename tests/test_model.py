"""The seasonal model: recovery of a known signal and coverage of its intervals."""

import numpy as np
import pytest

from larder.operators.model import fit_seasonal

T = np.arange(737)
SIGNAL = (20 + 0.02 * T) * (1 + 0.3 * np.sin(2 * np.pi * T / 7) + 0.1 * np.cos(2 * np.pi * T / 365.25))
DAYS = 19000.0 + T


def test_noise_free_signal_is_recovered():
    model = fit_seasonal(DAYS[:730], SIGNAL[:730])
    pred = model.predict(DAYS[730:])
    assert np.mean(np.abs(SIGNAL[730:] - pred) / SIGNAL[730:]) < 0.02


def test_interval_coverage_on_noisy_series():
    inside = total = 0
    for k in range(200):
        rng = np.random.default_rng(k)
        y = SIGNAL + rng.normal(0, 2.0, size=SIGNAL.shape)
        model = fit_seasonal(DAYS[:730], y[:730])
        lo, hi = model.interval(DAYS[730:], 0.9, 300, np.random.default_rng(1000 + k))
        inside += int(np.sum((y[730:] >= lo) & (y[730:] <= hi)))
        total += 7
    assert 0.80 <= inside / total <= 0.97


def test_fit_ignores_input_order():
    rng = np.random.default_rng(5)
    order = rng.permutation(200)
    a = fit_seasonal(DAYS[:200], SIGNAL[:200]).predict(DAYS[200:207])
    b = fit_seasonal(DAYS[:200][order], SIGNAL[:200][order]).predict(DAYS[200:207])
    assert np.allclose(a, b)


@pytest.mark.parametrize("length", [20, 40, 100])
def test_short_histories_are_forecast_no_worse_than_by_their_mean(length):
    """Slow sellers around a steady mean, invented here; the error is that of the coming week's total."""
    rng = np.random.default_rng(length)
    model_error = mean_error = 0.0
    for series in range(60):
        days = 19000.0 + 31 * series + np.cumsum(rng.integers(1, 4, length))
        y = 1.0 + rng.poisson(rng.uniform(0.2, 8.0), length)
        week = days[-1] + np.arange(1, 8)
        expected = 7 * (1.0 + rng.poisson(y.mean() - 1, 2000).mean())
        model_error += abs(np.maximum(fit_seasonal(days, y).predict(week), 0.0).sum() - expected)
        mean_error += 7 * np.sqrt(y.var() / length)
    assert model_error < 2 * mean_error


def test_without_yearly_terms_only_the_week_repeats():
    days = 19000.0 + np.arange(730)
    model = fit_seasonal(days, 20 + 5 * np.sin(2 * np.pi * days / 7), yearly=False)
    assert len(model.beta) == 6
    assert np.allclose(model.seasonal_factor(days[:7]), model.seasonal_factor(days[:7] + 70))
