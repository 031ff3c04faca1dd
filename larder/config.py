"""Run parameters of the forecasting and replenishment jobs."""

from __future__ import annotations

from dataclasses import dataclass

from larder.functions import ISO_DATE


@dataclass(frozen=True)
class RunConfig:
    """Parameters of a replenishment run.

    horizon: days forecast after the last sale date.
    safety_buffer: fraction added to every ingredient requirement.
    min_history: days with a sale a SKU needs before it gets the seasonal model.
    holdout_days: days at the end of each series kept back to score the model.
    seed: base seed of the interval simulation; each SKU mixes in a hash of its key.
    changepoint_prior_scale: scale of the Laplace prior on trend slope changes.
    interval_width: coverage of the prediction interval.
    fallback_band: lower and upper multiples of the mean for fallback bounds.
    price_tolerance: largest accepted gap between a line total and quantity x price.
    anchor: 'series' forecasts each SKU from its own last sale and keeps only
        days after the global last date; 'global' forecasts the common week.
    date_formats: written forms of order dates that are read, in order of preference.
    """

    horizon: int = 7
    safety_buffer: float = 0.10
    min_history: int = 20
    holdout_days: int = 7
    seed: int = 42
    changepoint_prior_scale: float = 0.1
    interval_width: float = 0.90
    fallback_band: tuple[float, float] = (0.7, 1.3)
    price_tolerance: float = 0.05
    anchor: str = "series"
    date_formats: tuple[str, ...] = (ISO_DATE,)
    interval_samples: int = 500
    top_products: int = 20
    top_skus: int = 6
    top_ingredients: int = 20
    histogram_bins: int = 30
