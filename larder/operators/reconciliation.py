"""Daily forecasts for SKUs, categories and the whole chain that add up.

Each series is forecast on its own. The forecasts of a day are then moved as
little as possible, small series more than large ones, until every category is
the sum of its SKUs and the total the sum of the categories, with none below 0.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import RunConfig
from larder.operators.forecasting import EPOCH, Fitter, default_fitter, fit_partitions

SKU, CATEGORY, TOTAL = "sku", "category", "total"


def sku_day_categories(sales: DataFrame) -> DataFrame:
    """Units per SKU, day and category: all that the clean lines are read for."""
    return sales.groupBy("sku", F.col("order_date").alias("ds"), "category").agg(F.sum("quantity").alias("y"))


def sku_categories(sold: DataFrame) -> DataFrame:
    """The category with most of each SKU's units; of several, the first by name."""
    units = sold.groupBy("sku", "category").agg(F.sum("y").alias("units"))
    best = F.row_number().over(Window.partitionBy("sku").orderBy(F.desc("units"), "category"))
    return units.withColumn("place", best).filter("place = 1").select("sku", "category")


def sales_series(sold: DataFrame) -> DataFrame:
    """Daily units of each SKU, category and the total (``level``, ``name``), with the category above each SKU as ``parent``."""
    daily = sold.groupBy("sku", "ds").agg(F.sum("y").alias("y")).join(sku_categories(sold), "sku")
    members = [(F.lit(SKU), F.col("sku"), F.col("category")), (F.lit(CATEGORY), F.col("category"), F.lit(TOTAL))]
    members.append((F.lit(TOTAL), F.lit(TOTAL), F.lit(None).cast("string")))
    levels = F.array(*[F.struct(a.alias("level"), b.alias("name"), c.alias("parent")) for a, b, c in members])
    return daily.select("ds", "y", F.inline(levels)).groupBy("level", "name", "parent", "ds").agg(F.sum("y").alias("y"))


def make_base_fitter(config: RunConfig, fitter: Fitter | None = None):
    """The grouped function: one series up to one cutoff, forecast for the days after it.

    Days without a sale since the first one count as 0. A series with fewer
    than ``min_history`` days sold, or whose fit fails, gets its mean.
    """
    fit = fitter or default_fitter

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        sold = np.array([(day - EPOCH).days for day in pdf["ds"]])
        end = (first["cutoff"] - EPOCH).days
        days = np.arange(sold.min(), end + 1)
        y = np.zeros(len(days))
        y[sold - days[0]] = pdf["y"]
        target = end + np.arange(1, config.horizon + 1)
        forecast = np.full(config.horizon, y.mean())
        if len(sold) >= config.min_history:
            try:
                predicted = fit(f"{first['level']}:{first['name']}", days.astype(float), y, config).predict(target.astype(float))
                forecast = predicted if np.all(np.isfinite(predicted)) else forecast
            except Exception:
                pass
        rows = pd.DataFrame({"ds": [EPOCH + dt.timedelta(days=int(day)) for day in target], "base_yhat": np.maximum(forecast, 0.0)})
        return rows.assign(units=y.sum(), **{name: first[name] for name in ("cutoff", "level", "name", "parent")})[BASE_COLUMNS]

    return run


BASE_COLUMNS = ["cutoff", "level", "name", "parent", "ds", "base_yhat", "units"]
BASE_SCHEMA = "cutoff date, level string, name string, parent string, ds date, base_yhat double, units double"


def base_forecasts(series: DataFrame, cutoffs: list[dt.date], config: RunConfig, fitter: Fitter | None = None) -> DataFrame:
    """Every series forecast on its own for the days after each cutoff, from the days up to it."""
    dates = F.array(*[F.lit(cutoff) for cutoff in cutoffs])
    seen = series.withColumn("cutoff", F.explode(dates)).filter(F.col("ds") <= F.col("cutoff"))
    keys = ["cutoff", "level", "name"]
    spread = seen.repartition(fit_partitions(series.sparkSession), *keys)
    return spread.groupBy(*keys).applyInPandas(make_base_fitter(config, fitter), BASE_SCHEMA)


def reconciled(base: np.ndarray, units: np.ndarray, parent: np.ndarray, upper: np.ndarray, upper_units: np.ndarray) -> np.ndarray:
    """SKU forecasts that minimise the weighted squares of all changes, none below 0.

    ``base`` and ``units`` are those of the SKUs, ``parent`` the place of each
    SKU's category in ``upper``, whose last entry is the total. A change costs
    its square divided by the series' units, also for the sums above the SKUs.

    A SKU above 0 lies ``units`` times the pull of its category and the total
    below its base. For a given set of SKUs above 0 the pulls follow from one
    linear equation; the set is corrected until it agrees with them.
    """
    count = len(upper) - 1
    above = base > 0
    for _ in range(100 + len(base)):
        sums = np.bincount(parent[above], base[above], minlength=count)
        weights = np.bincount(parent[above], units[above], minlength=count)
        # Category sum X = sums - weights * (own + total), own = (X - upper) / upper_units; solved for own, then for total.
        share = upper_units[:-1] / (upper_units[:-1] + weights)
        free = share * sums + (1 - share) * upper[:-1]
        slope = share * weights
        total = (free.sum() - upper[-1]) / (upper_units[-1] + slope.sum())
        own = (free - slope * total - upper[:-1]) / upper_units[:-1]
        values = base - units * (own + total)[parent]
        if np.array_equal(values > 0, above):
            break
        above = values > 0
    return np.maximum(values, 0.0)


def _reconciled_day(day: pd.DataFrame) -> pd.DataFrame:
    """All series of one forecast day: one row each."""
    skus, categories = day[day["level"] == SKU], day[day["level"] == CATEGORY]
    upper = pd.concat([categories, day[day["level"] == TOTAL]])
    parent = pd.Index(categories["name"]).get_indexer(skus["parent"])
    values = reconciled(*(skus[c].to_numpy() for c in ("base_yhat", "units")), parent, *(upper[c].to_numpy() for c in ("base_yhat", "units")))
    sums = np.bincount(parent, values, minlength=len(categories))
    result = pd.concat([skus, upper])
    return result.assign(yhat=np.concatenate([values, sums, [sums.sum()]]))[[*BASE_COLUMNS, "yhat"]]


def reconciled_forecasts(base: DataFrame) -> DataFrame:
    """The base forecasts with ``yhat``, which add up. A task holds one day: a row per SKU, category and total."""
    return base.groupBy("cutoff", "ds").applyInPandas(_reconciled_day, f"{BASE_SCHEMA}, yhat double")


def level_errors(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Per level, absolute error over units sold, before and after reconciling, on the days that ``series`` covers."""
    actual = series.select("level", "name", "ds", "y")
    joined = forecasts.join(actual, ["level", "name", "ds"], "left").withColumn("y", F.coalesce("y", F.lit(0.0)))
    error = {name: F.sum(F.abs(F.col(name) - F.col("y"))) for name in ("base_yhat", "yhat")}
    sold = F.nullif(F.sum("y"), F.lit(0.0))
    return joined.groupBy("level").agg(
        F.sum("y").alias("actual_units"),
        (error["base_yhat"] / sold).alias("error_before"),
        (error["yhat"] / sold).alias("error_after"),
    )
