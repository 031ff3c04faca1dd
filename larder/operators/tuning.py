"""Choice of the seasonal model's settings by how they would have forecast past weeks."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import RunConfig
from larder.operators.forecasting import EPOCH, fit_partitions, weekly_units_from
from larder.operators.model import fit_seasonal


@dataclass(frozen=True)
class Setting:
    """Scale of the prior on slope changes, and whether the year is seasonal."""

    changepoint_scale: float = 0.1
    yearly: bool = True


STANDARD = Setting()
SETTINGS = tuple(Setting(scale, yearly) for scale in (0.01, 0.1, 1.0) for yearly in (True, False))
TRIAL_SCHEMA = "sku string, cutoff date, changepoint_scale double, yearly boolean, forecast double, actual double"


def _trials(cutoffs: list[dt.date], settings: tuple[Setting, ...], config: RunConfig):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds", kind="stable")
        days, y = np.array([(day - EPOCH).days for day in pdf["ds"]], float), pdf["y"].to_numpy(float)
        rows = []
        for cutoff in cutoffs:
            end = float((cutoff - EPOCH).days)
            seen, after = days <= end, (days > end) & (days <= end + config.horizon)
            if not seen.any():
                continue
            for setting in settings:
                units = np.nan
                if seen.sum() >= config.min_history:
                    try:
                        model = fit_seasonal(days[seen], y[seen], setting.changepoint_scale, setting.yearly)
                        units = np.maximum(model.predict(end + np.arange(1, config.horizon + 1)), 0.0).sum()
                    except Exception:
                        pass
                elif cutoff != cutoffs[-1]:
                    continue
                units = units if np.isfinite(units) else config.horizon * y[seen].mean()
                rows.append((pdf["sku"].iloc[0], cutoff, setting.changepoint_scale, setting.yearly, units, y[after].sum()))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in TRIAL_SCHEMA.split(", ")])

    return run


def setting_trials(
    daily: DataFrame,
    last_date: dt.date,
    settings: tuple[Setting, ...] = SETTINGS,
    config: RunConfig = RunConfig(),
    weeks: int = 4,
) -> DataFrame:
    """Units forecast and sold per SKU, cutoff and setting, for the last ``weeks`` weeks and the coming one.

    At past cutoffs only SKUs with ``min_history`` days sold by then take part.
    In the coming week the others, and all failed fits, get their mean. All
    fits of a SKU run in one task.
    """
    cutoffs = [last_date - dt.timedelta(days=config.horizon * week) for week in range(weeks, -1, -1)]
    series = daily.select("sku", "ds", "y").repartition(fit_partitions(daily.sparkSession), "sku")
    return series.groupBy("sku").applyInPandas(_trials(cutoffs, settings, config), TRIAL_SCHEMA)


def compared_settings(trials: DataFrame, last_date: dt.date, settings: tuple[Setting, ...] = SETTINGS) -> DataFrame:
    """One row per setting: its error over all past weeks as a share of the units sold, and which one is best.

    Errors equal to six decimals go to the standard setting, then to the
    smaller scale, then to the one without yearly seasonality.
    """
    tried = trials.sparkSession.createDataFrame([(s.changepoint_scale, s.yearly) for s in settings], "changepoint_scale double, yearly boolean")
    sums = (
        trials.filter(F.col("cutoff") < F.lit(last_date))
        .groupBy("changepoint_scale", "yearly")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.sum("actual").alias("actual_units"),
            F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("off"),
        )
    )
    standard = (F.col("changepoint_scale") == STANDARD.changepoint_scale) & (F.col("yearly") == STANDARD.yearly)
    # One row per setting, so a single task is enough.
    order = Window.orderBy(F.asc_nulls_last(F.round("error", 6)), F.desc(standard), "changepoint_scale", "yearly")
    return (
        tried.join(sums, ["changepoint_scale", "yearly"], "left")
        .withColumn("error", F.col("off") / F.nullif("actual_units", F.lit(0.0)))
        .select(
            "changepoint_scale",
            "yearly",
            F.coalesce("forecasts", F.lit(0)).cast("long").alias("forecasts"),
            F.coalesce("actual_units", F.lit(0.0)).alias("actual_units"),
            "error",
            (F.row_number().over(order) == 1).alias("best"),
        )
    )


def coming_week(trials: DataFrame, compared: DataFrame, last_date: dt.date) -> DataFrame:
    """Whole units per SKU for the coming week under the best setting."""
    best = compared.filter("best").select("changepoint_scale", "yearly")
    coming = trials.filter(F.col("cutoff") == F.lit(last_date)).join(best, ["changepoint_scale", "yearly"])
    return coming.select("sku", weekly_units_from(F.col("forecast")).alias("predicted_qty_week"))
