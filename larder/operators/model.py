"""Seasonal demand model for one daily series, fitted with numpy.

The model follows the additive-trend, multiplicative-seasonality form
described by Taylor and Letham ("Forecasting at Scale", The American
Statistician, 2018)::

    y(t) = g(t) * (1 + X(t) . beta) + noise

``g`` is piecewise linear with changepoints spread over the first 80% of the
observations. ``X`` holds Fourier terms of order 3 for the week and order 10
for the year (365.25 days). Time is scaled to 0..1 over the history and ``y`` is
divided by its largest absolute value.

The priors are stated per year: growth has a normal prior, slope changes a
Laplace prior of scale 0.1, and the yearly terms a normal prior that narrows
with their order. On a history shorter than a year all three narrow with its
length, so a few weeks of sales can't claim fast growth or a yearly pattern,
and the forecast stays near their mean. A long history outweighs the priors.

The posterior mode is found by alternating two exact penalised least-squares
steps (trend given seasonality, seasonality given trend) and a noise update;
the Laplace prior enters through iteratively reweighted ridge weights. The
noise is estimated from the residuals and the degrees of freedom that the fit
leaves, so a short series isn't taken for a noise-free one.

Prediction intervals simulate future slope changes at the historical rate and
size plus Gaussian noise, and take the central quantiles.

This module is plain numpy and is called once per series inside a grouped
Spark task; a series has at most one row per calendar day.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WEEK_DAYS = 7.0
YEAR_DAYS = 365.25
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
LEVEL_PRIOR_SCALE = 5.0
GROWTH_PRIOR_SCALE = 0.2
WEEKLY_PRIOR_SCALE = 0.2
YEARLY_PRIOR_SCALE = 0.1


class FitError(ValueError):
    """The series cannot be fitted, or the fit gives non-finite values."""


def fourier_terms(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """sin and cos of 2*pi*n*days/period for n = 1..order, with days since 1970-01-01."""
    angle = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.concatenate([np.sin(angle), np.cos(angle)], axis=1)


def seasonal_design(days: np.ndarray, yearly: bool = True) -> np.ndarray:
    weekly_terms = fourier_terms(days, WEEK_DAYS, WEEKLY_ORDER)
    if not yearly:
        return weekly_terms
    return np.concatenate([weekly_terms, fourier_terms(days, YEAR_DAYS, YEARLY_ORDER)], axis=1)


def seasonal_prior_scales(years: float, yearly: bool = True) -> np.ndarray:
    """Prior scale of each column of ``seasonal_design``; ``years`` is the covered part of a year, at most 1."""
    weekly_terms = np.full(2 * WEEKLY_ORDER, WEEKLY_PRIOR_SCALE)
    if not yearly:
        return weekly_terms
    return np.concatenate([weekly_terms, np.tile(YEARLY_PRIOR_SCALE * years / np.arange(1, YEARLY_ORDER + 1), 2)])


def changepoint_positions(t: np.ndarray, n_changepoints: int = N_CHANGEPOINTS) -> np.ndarray:
    """Scaled times of the trend changepoints: evenly spaced rows of the first 80% of the history."""
    head = int(np.floor(len(t) * CHANGEPOINT_RANGE))
    count = min(n_changepoints, head - 1)
    if count < 1:
        return np.empty(0)
    rows = np.linspace(0, head - 1, count + 1).round().astype(int)[1:]
    return t[rows]


def trend_design(t: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    """Columns 1, t and the hinges (t - c)+ of each changepoint."""
    hinges = np.maximum(t[:, None] - changepoints[None, :], 0.0)
    return np.concatenate([np.ones((len(t), 1)), t[:, None], hinges], axis=1)


@dataclass
class SeasonalModel:
    """A fitted series: scaling, trend and seasonal coefficients and noise level."""

    day0: float
    span: float
    y_scale: float
    changepoints: np.ndarray
    theta: np.ndarray
    beta: np.ndarray
    sigma: float
    yearly: bool = True

    def scaled_time(self, days: np.ndarray) -> np.ndarray:
        return (np.asarray(days, dtype=float) - self.day0) / self.span

    def trend(self, days: np.ndarray) -> np.ndarray:
        return trend_design(self.scaled_time(days), self.changepoints) @ self.theta

    def seasonal_factor(self, days: np.ndarray) -> np.ndarray:
        return 1.0 + seasonal_design(np.asarray(days, dtype=float), self.yearly) @ self.beta

    def predict(self, days: np.ndarray) -> np.ndarray:
        """Expected demand on the given days (days since 1970-01-01)."""
        return self.y_scale * self.trend(days) * self.seasonal_factor(days)

    def interval(
        self, days: np.ndarray, width: float, samples: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of a ``width`` prediction interval on the given days."""
        days = np.asarray(days, dtype=float)
        t = self.scaled_time(days)
        base = self.trend(days)
        trend = np.repeat(base[None, :], samples, axis=0)
        horizon_end = max(float(t.max()), 1.0)
        deltas = self.theta[2:]
        if horizon_end > 1.0 and len(self.changepoints) > 0:
            rate = len(self.changepoints) * (horizon_end - 1.0)
            counts = rng.poisson(rate, size=samples)
            total = int(counts.sum())
            if total:
                owner = np.repeat(np.arange(samples), counts)
                at = rng.uniform(1.0, horizon_end, size=total)
                size = rng.laplace(0.0, np.mean(np.abs(deltas)) + 1e-8, size=total)
                shift = size[:, None] * np.maximum(t[None, :] - at[:, None], 0.0)
                np.add.at(trend, owner, shift)
        noise = rng.normal(0.0, self.sigma, size=trend.shape)
        draws = self.y_scale * (trend * self.seasonal_factor(days)[None, :] + noise)
        tail = (1.0 - width) / 2.0
        lower, upper = np.quantile(draws, [tail, 1.0 - tail], axis=0)
        return lower, upper


def penalised_fit(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge coefficients and the degrees of freedom that they use."""
    inner = x.T @ x
    solved = np.linalg.solve(inner + penalty, np.column_stack([x.T @ y, inner]))
    return solved[:, 0], float(np.trace(solved[:, 1:]))


def fit_seasonal(
    days: np.ndarray,
    y: np.ndarray,
    changepoint_prior_scale: float = 0.1,
    yearly: bool = True,
    iterations: int = 60,
    tol: float = 1e-9,
) -> SeasonalModel:
    """Posterior-mode fit of the seasonal model to one series.

    ``days`` are days since 1970-01-01 (any order); ``y`` the demand on them.
    Without ``yearly`` only the week is seasonal. Raises ``FitError`` when the series is too short or the fit is not finite.
    """
    order = np.argsort(days, kind="stable")
    days = np.asarray(days, dtype=float)[order]
    y = np.asarray(y, dtype=float)[order]
    if len(y) < 2 or not np.all(np.isfinite(y)):
        raise FitError("need at least two finite observations")
    day0 = days[0]
    span = days[-1] - days[0] or 1.0
    t = (days - day0) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale

    cps = changepoint_positions(t)
    a = trend_design(t, cps)
    x = seasonal_design(days, yearly)
    n_trend, n_season = a.shape[1], x.shape[1]

    theta = np.linalg.lstsq(a[:, :2], ys, rcond=None)[0]
    theta = np.concatenate([theta, np.zeros(n_trend - 2)])
    beta = np.zeros(n_season)
    sigma2 = max(float(np.mean((ys - a @ theta) ** 2)), 1e-6)
    sigma_floor2 = 1e-8
    years = min(span / YEAR_DAYS, 1.0)
    ridge_beta = np.diag(1.0 / seasonal_prior_scales(years, yearly) ** 2)
    ridge_line = [1.0 / LEVEL_PRIOR_SCALE**2, 1.0 / (GROWTH_PRIOR_SCALE * years) ** 2]
    previous = np.inf
    for _ in range(iterations):
        # Trend given seasonality: ridge on (m, k), reweighted ridge (L1) on slope changes.
        s = 1.0 + x @ beta
        a_s = a * s[:, None]
        l1_weights = 1.0 / (changepoint_prior_scale * years * (np.abs(theta[2:]) + 1e-4))
        theta, used = penalised_fit(a_s, ys, sigma2 * np.diag(np.concatenate([ridge_line, l1_weights])))
        # Seasonality given trend: ridge regression of the remainder on g(t) * X(t).
        g = a @ theta
        x_g = x * g[:, None]
        beta, used_by_seasons = penalised_fit(x_g, ys - g, sigma2 * ridge_beta)
        resid = ys - g * (1.0 + x @ beta)
        rss = float(resid @ resid)
        sigma2 = max(rss / max(len(ys) - used - used_by_seasons, 1.0), sigma_floor2)
        objective = 0.5 * rss / sigma2 + 0.5 * len(ys) * np.log(sigma2)
        if abs(previous - objective) <= tol * max(1.0, abs(objective)):
            break
        previous = objective

    model = SeasonalModel(
        day0=float(day0),
        span=float(span),
        y_scale=y_scale,
        changepoints=cps,
        theta=theta,
        beta=beta,
        sigma=float(np.sqrt(sigma2)),
        yearly=yearly,
    )
    if not (np.all(np.isfinite(theta)) and np.all(np.isfinite(beta)) and np.isfinite(model.sigma)):
        raise FitError("fit did not converge to finite values")
    return model
