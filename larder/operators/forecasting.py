"""Per-SKU demand forecasting on the daily series.

Below, ``L`` is the last sale date over all SKUs, ``m`` one SKU's last sale
date and ``H`` the horizon.

* SKUs with fewer than ``min_history`` days sold get a flat forecast from the
  mean of their days sold, for ``L+1 .. L+H``.
* The others get the seasonal model, fitted per SKU in a grouped pandas task.
  With ``anchor='series'`` the forecast starts the day after ``m`` and only
  days after ``L`` are kept, so a SKU gets ``max(0, H - (L - m))`` rows and a
  SKU whose last sale was more than ``H - 1`` days before ``L`` gets none.
  With ``anchor='global'`` every SKU is forecast for ``L+1 .. L+H``.
* A SKU whose fit fails, or gives non-finite values, falls back to the mean.
* The last ``holdout_days`` of each modelled series score the model. With
  ``anchor='series'`` the backtest predicts the days after the last training
  date, so a validation day is only covered when the SKU sold exactly
  ``holdout_days`` before ``m``; otherwise the error is null. With
  ``anchor='global'`` the model predicts the validation days themselves.
* ``rolling_backtest`` scores several weekly cutoffs per SKU, so irregular
  sellers are scored too; ``sku_lifecycle`` shows how many forecast days each
  SKU gets and so which ones the series anchor leaves out of the order.

Only the daily series (one row per SKU and day sold) reaches Python; its size
is bounded by the calendar, however many lines a SKU sells. The series are
spread over tasks by SKU with an explicit repartition, so adaptive execution
cannot merge the CPU-heavy fits into one task.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.config import RunConfig
from larder.functions import round_half_even
from larder.operators.model import SeasonalModel, fit_seasonal

SEASONAL = "seasonal"
FALLBACK = "mean_fallback"

Fitter = Callable[[str, np.ndarray, np.ndarray, RunConfig], SeasonalModel]

MODEL_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

FORECAST_COLUMNS = ["sku", "ds", "yhat", "yhat_lower", "yhat_upper", "method"]
EPOCH = dt.date(1970, 1, 1)


# ---------------------------------------------------------------------------
# Window and routing
# ---------------------------------------------------------------------------


def forecast_window(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """One row: last sale date L over all SKUs, the period L+1 .. L+H and its label."""
    last = daily.agg(F.max("ds").alias("last_date"))
    start = F.date_add("last_date", 1)
    end = F.date_add("last_date", horizon)
    return last.select(
        "last_date",
        start.alias("period_start"),
        end.alias("period_end"),
        F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit("  to  "), F.date_format(end, "yyyy-MM-dd")).alias(
            "period_label"
        ),
    )


def last_sale_date(daily: DataFrame) -> dt.date:
    """L as a Python date: a one-row aggregate, used as a constant in later plans.

    An empty series has no SKU to forecast, so any date will do for it.
    """
    return daily.agg(F.max("ds")).first()[0] or EPOCH


def route_series(daily: DataFrame, min_history: int = 20) -> DataFrame:
    """Per SKU: days sold, mean daily units, last sale and the method it gets."""
    return (
        daily.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("days_sold"),
            F.avg("y").alias("mean_y"),
            F.max("ds").alias("last_date"),
        )
        .withColumn(
            "method", F.when(F.col("days_sold") >= min_history, F.lit(SEASONAL)).otherwise(F.lit(FALLBACK))
        )
    )


def sku_lifecycle(daily: DataFrame, horizon: int = 7, min_history: int = 20) -> DataFrame:
    """Per SKU: first and last sale, days sold, span, days since its last sale and forecast days.

    ``forecast_days`` is how many days of the coming week the SKU's forecast
    covers with each SKU anchored at its own last sale: a seasonal SKU that
    stopped selling d days before the global last date gets max(0, H - d), a
    fallback SKU always gets H. SKUs below H add less than a week to the
    purchase order; at 0 they add nothing, which points at retired items.
    The global last date comes from a one-row aggregate of the SKUs' own.
    """
    per_sku = daily.groupBy("sku").agg(
        F.min("ds").alias("first_sale"),
        F.max("ds").alias("last_sale"),
        F.count(F.lit(1)).alias("days_sold"),
    )
    # A SKU's last sale, read with its other two columns (always set together), so that the optimiser keeps the whole
    # aggregate under both branches and they share its exchange: one scan of the lines.
    sold = F.col("first_sale").isNotNull() & (F.col("days_sold") > 0)
    last = per_sku.agg(F.max(F.when(sold, F.col("last_sale"))).alias("last_date"))
    since = F.datediff("last_date", "last_sale")
    seasonal = F.col("days_sold") >= min_history
    return per_sku.crossJoin(F.broadcast(last)).select(
        "sku",
        "first_sale",
        "last_sale",
        "days_sold",
        (F.datediff("last_sale", "first_sale") + 1).alias("span_days"),
        since.alias("days_since_last_sale"),
        F.when(seasonal, F.lit(SEASONAL)).otherwise(F.lit(FALLBACK)).alias("method"),
        F.when(seasonal, F.greatest(F.lit(horizon) - since, F.lit(0))).otherwise(F.lit(horizon)).alias("forecast_days"),
    )


def mean_fallback_forecast(
    routes: DataFrame, last_date: dt.date, horizon: int = 7, band: tuple[float, float] = (0.7, 1.3)
) -> DataFrame:
    """Flat forecast for L+1 .. L+H from the mean of the days sold, with a fixed band.

    ``routes`` is any frame with ``sku`` and ``mean_y``; every row gets H days.
    """
    mu = F.col("mean_y")
    days = F.sequence(F.date_add(F.lit(last_date), 1), F.date_add(F.lit(last_date), horizon))
    return routes.select(
        "sku",
        F.explode(days).alias("ds"),
        F.greatest(mu, F.lit(0.0)).alias("yhat"),
        F.greatest(mu * band[0], F.lit(0.0)).alias("yhat_lower"),
        (mu * band[1]).alias("yhat_upper"),
        F.lit(FALLBACK).alias("method"),
    )


def mean_weekly_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Weekly units per SKU when every SKU is forecast by its mean daily demand."""
    return (
        daily.groupBy("sku")
        .agg(F.avg("y").alias("mean_y"))
        .select("sku", weekly_units_from(F.col("mean_y") * F.lit(float(horizon))).alias("predicted_qty_week"))
    )


def weekly_units_from(x: F.Column) -> F.Column:
    """max(0, round-half-even(round-half-even(x, 6))) as a whole number of units.

    Rounding to 6 places first removes the noise of adding seven copies of a
    mean, which can land either side of an exact half.
    """
    return F.greatest(F.rint(F.rint(x * F.lit(1e6)) / F.lit(1e6)), F.lit(0.0)).cast("bigint")


def weekly_forecast(forecast: DataFrame) -> DataFrame:
    """Forecast units per SKU for the coming week: the daily yhat summed, then rounded."""
    return forecast.groupBy("sku").agg(weekly_units_from(F.sum("yhat")).alias("predicted_qty_week"))


def holdout_split(daily: DataFrame, routes: DataFrame, days: int = 7, min_history: int = 20) -> DataFrame:
    """Modelled SKUs' rows tagged 'train' (ds <= m - days) or 'validation'.

    ``has_enough`` marks SKUs with at least ``min_history`` training rows.
    """
    modelled = routes.filter(F.col("method") == SEASONAL).select("sku", F.col("last_date").alias("m"))
    tagged = daily.join(modelled, "sku").withColumn(
        "part", F.when(F.col("ds") <= F.date_sub("m", days), F.lit("train")).otherwise(F.lit("validation"))
    )
    train_rows = F.count_if(F.col("part") == "train").over(Window.partitionBy("sku"))
    return tagged.select("sku", "ds", "y", "part", (train_rows >= min_history).alias("has_enough"))


# ---------------------------------------------------------------------------
# Model fits
# ---------------------------------------------------------------------------


def default_fitter(sku: str, days: np.ndarray, y: np.ndarray, config: RunConfig) -> SeasonalModel:
    return fit_seasonal(days, y, changepoint_prior_scale=config.changepoint_prior_scale)


def series_seed(seed: int, sku: str) -> np.random.Generator:
    """Random stream of one SKU: the run seed mixed with a CRC of its key.

    Independent of partitioning and task order, so reruns give the same bounds.
    """
    return np.random.default_rng([seed, zlib.crc32(sku.encode("utf-8"))])


def _to_days(values: pd.Series) -> np.ndarray:
    return np.array([(d - EPOCH).days for d in values], dtype=float)


def _to_dates(days: np.ndarray) -> list[dt.date]:
    return [EPOCH + dt.timedelta(days=int(d)) for d in days]


def _model_rows(sku: str, kind: str, days: np.ndarray, yhat, lower=None, upper=None) -> pd.DataFrame:
    n = len(days)
    return pd.DataFrame(
        {
            "sku": [sku] * n,
            "kind": [kind] * n,
            "ds": _to_dates(days),
            "yhat": np.asarray(yhat, dtype=float),
            "yhat_lower": np.full(n, np.nan) if lower is None else np.asarray(lower, dtype=float),
            "yhat_upper": np.full(n, np.nan) if upper is None else np.asarray(upper, dtype=float),
            "status": [None] * n,
        }
    )


def _status_row(sku: str, kind: str, status: str) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "sku": [sku],
            "kind": [kind],
            "ds": [None],
            "yhat": [np.nan],
            "yhat_lower": [np.nan],
            "yhat_upper": [np.nan],
            "status": [status],
        }
    )


def make_series_fitter(
    last_date: dt.date, config: RunConfig, fitter: Fitter | None = None, backtest: bool = True
):
    """The grouped function: backtest fit (unless switched off) and full fit of one SKU's series.

    Emits 'forecast' rows, 'backtest' prediction rows, and one 'fit' and one
    'holdout' status row, so every SKU reaches the evaluation even without
    forecast rows.
    """
    fit = fitter or default_fitter
    last_day = float((last_date - EPOCH).days)
    horizon, holdout = config.horizon, config.holdout_days

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sku = str(pdf["sku"].iloc[0])
        pdf = pdf.sort_values("ds", kind="stable")
        days = _to_days(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float)
        m = days.max()
        out = []

        # Backtest: train on ds <= m - holdout, score the last days.
        train = days <= m - holdout
        if not backtest:
            out.append(_status_row(sku, "holdout", "skipped"))
        elif train.sum() < config.min_history:
            out.append(_status_row(sku, "holdout", "short"))
        else:
            try:
                model = fit(sku, days[train], y[train], config)
                if config.anchor == "global":
                    target = days[~train]
                else:
                    t_end = days[train].max()
                    target = t_end + np.arange(1, holdout + 1)
                pred = model.predict(target)
                if not np.all(np.isfinite(pred)):
                    raise ValueError("non-finite backtest")
                out.append(_model_rows(sku, "backtest", target, pred))
                out.append(_status_row(sku, "holdout", "ok"))
            except Exception:
                out.append(_status_row(sku, "holdout", "failed"))

        # Full fit on every row, forecast after the SKU's own last sale (or after L).
        try:
            model = fit(sku, days, y, config)
            if config.anchor == "global":
                target = last_day + np.arange(1, horizon + 1)
            else:
                target = m + np.arange(1, horizon + 1)
                target = target[target > last_day]
            if len(target):
                pred = model.predict(target)
                lower, upper = model.interval(
                    target, config.interval_width, config.interval_samples, series_seed(config.seed, sku)
                )
                if not (np.all(np.isfinite(pred)) and np.all(np.isfinite(lower)) and np.all(np.isfinite(upper))):
                    raise ValueError("non-finite forecast")
                yhat = np.maximum(pred, 0.0)
                out.append(_model_rows(sku, "forecast", target, yhat, np.minimum(np.maximum(lower, 0.0), yhat), upper))
            out.append(_status_row(sku, "fit", "ok"))
        except Exception:
            out = [r for r in out if r["kind"].iloc[0] != "forecast"]
            out.append(_status_row(sku, "fit", "failed"))
        return pd.concat(out, ignore_index=True)

    return run


def fit_partitions(spark) -> int:
    """Tasks for the model fits: at least two per core, and no fewer than the shuffle partitions.

    The fits are CPU-bound and their input is small in bytes, so the count
    follows the cluster's cores rather than the data size.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, 2 * spark.sparkContext.defaultParallelism)


def fit_series_models(
    daily: DataFrame,
    routes: DataFrame,
    last_date: dt.date,
    config: RunConfig = RunConfig(),
    fitter: Fitter | None = None,
    partitions: int | None = None,
    backtest: bool = True,
) -> DataFrame:
    """Fit every modelled SKU in parallel; returns the long model output table.

    Rows: kind 'forecast' (ds, yhat, bounds), 'backtest' (ds, yhat) and the
    status rows 'fit' and 'holdout'. Only ``sku, ds, y`` reach Python. Without
    ``backtest`` each SKU is fitted once, and no hold-out errors follow.
    """
    n = partitions or fit_partitions(daily.sparkSession)
    modelled = routes.filter(F.col("method") == SEASONAL).select("sku")
    series = daily.join(modelled, "sku", "left_semi").select("sku", "ds", "y").repartition(n, "sku")
    fit = make_series_fitter(last_date, config, fitter, backtest)
    return series.groupBy("sku").applyInPandas(fit, MODEL_OUTPUT_SCHEMA)


ROLLING_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("cutoff", T.DateType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("yhat", T.DoubleType()),
    ]
)


def make_rolling_fitter(config: RunConfig, cutoffs: int, fitter: Fitter | None = None):
    """The grouped function of the rolling backtest: one fit per cutoff of one SKU.

    Cutoff k (1..cutoffs) is the SKU's last sale minus k x horizon days. The
    model sees only days up to the cutoff and predicts the days with a sale in
    the following horizon days; a cutoff with fewer than ``min_history``
    training days, or no sale after it, is skipped. A failed fit leaves null
    predictions for its cutoff.
    """
    fit = fitter or default_fitter
    horizon = config.horizon

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sku = str(pdf["sku"].iloc[0])
        pdf = pdf.sort_values("ds", kind="stable")
        days = _to_days(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float)
        last = days.max()
        frames = []
        for k in range(1, cutoffs + 1):
            cutoff = last - k * horizon
            train = days <= cutoff
            scored = (days > cutoff) & (days <= cutoff + horizon)
            if train.sum() < config.min_history or not scored.any():
                continue
            try:
                pred = np.asarray(fit(sku, days[train], y[train], config).predict(days[scored]), dtype=float)
                pred = np.where(np.isfinite(pred), np.maximum(pred, 0.0), np.nan)
            except Exception:
                pred = np.full(int(scored.sum()), np.nan)
            n = int(scored.sum())
            frames.append(
                pd.DataFrame(
                    {
                        "sku": [sku] * n,
                        "cutoff": _to_dates(np.full(n, cutoff)),
                        "ds": _to_dates(days[scored]),
                        "y": y[scored],
                        "yhat": pred,
                    }
                )
            )
        if not frames:
            empty = {"sku": object, "cutoff": object, "ds": object, "y": float, "yhat": float}
            return pd.DataFrame({name: pd.Series([], dtype=kind) for name, kind in empty.items()})
        return pd.concat(frames, ignore_index=True)

    return run


def rolling_backtest(
    daily: DataFrame,
    routes: DataFrame,
    config: RunConfig = RunConfig(),
    cutoffs: int = 4,
    fitter: Fitter | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Forecast against actual units per modelled SKU for several weekly cutoffs.

    A single hold-out week scores only SKUs that sold on one particular day;
    scoring the weeks after ``cutoffs`` successive origins gives every
    regular or irregular seller several scores. One row per SKU and cutoff:
    days scored (days with a sale), actual and forecast units over those days,
    the mean absolute percentage error per day (null if a prediction is
    missing), the error of the week total and its sign as ``week_bias``
    (above 0: the forecast was too high). Fits run as one grouped call per
    SKU, spread over the cores as in ``fit_series_models``.
    """
    n = partitions or fit_partitions(daily.sparkSession)
    modelled = routes.filter(F.col("method") == SEASONAL).select("sku")
    series = daily.join(modelled, "sku", "left_semi").select("sku", "ds", "y").repartition(n, "sku")
    scored = series.groupBy("sku").applyInPandas(make_rolling_fitter(config, cutoffs, fitter), ROLLING_SCHEMA)
    err = F.abs(F.col("y") - F.col("yhat")) / F.abs(F.col("y"))
    per_cutoff = scored.groupBy("sku", "cutoff").agg(
        F.count(F.lit(1)).alias("days_scored"),
        F.sum("y").alias("actual_units"),
        F.sum("yhat").alias("forecast_units"),
        F.when(F.count("yhat") == F.count(F.lit(1)), F.avg(err)).alias("mape"),
        F.count("yhat").alias("predicted_days"),
    )
    complete = F.col("predicted_days") == F.col("days_scored")
    week_bias = (F.col("forecast_units") - F.col("actual_units")) / F.col("actual_units")
    return per_cutoff.select(
        "sku",
        "cutoff",
        "days_scored",
        "actual_units",
        F.when(complete, F.col("forecast_units")).alias("forecast_units"),
        "mape",
        F.when(complete, F.abs(week_bias)).alias("week_error"),
        F.when(complete, week_bias).alias("week_bias"),
    )


def seasonal_forecast_rows(model_output: DataFrame) -> DataFrame:
    """Forecast rows of SKUs whose full fit succeeded, tagged 'seasonal'."""
    return model_output.filter(F.col("kind") == "forecast").select(
        "sku", "ds", "yhat", "yhat_lower", "yhat_upper", F.lit(SEASONAL).alias("method")
    )


def failed_fits(model_output: DataFrame) -> DataFrame:
    """SKUs whose full fit failed."""
    return model_output.filter((F.col("kind") == "fit") & (F.col("status") == "failed")).select("sku")


def mape_by_sku(actuals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Mean of |y - max(yhat, 0)| / |y| over each SKU's actual rows.

    Null when any actual row has no prediction. ``actuals`` has (sku, ds, y),
    ``predictions`` (sku, ds, yhat).
    """
    joined = actuals.join(predictions.select("sku", "ds", "yhat"), ["sku", "ds"], "left")
    err = F.abs(F.col("y") - F.greatest(F.col("yhat"), F.lit(0.0))) / F.abs(F.col("y"))
    return joined.groupBy("sku").agg(
        F.when(F.count("yhat") == F.count(F.lit(1)), F.avg(F.when(F.col("yhat").isNotNull(), err))).alias("mape")
    )


def backtest_mape(daily: DataFrame, routes: DataFrame, model_output: DataFrame, config: RunConfig) -> DataFrame:
    """Hold-out error per modelled SKU; ``scored`` is true where it exists."""
    split = holdout_split(daily, routes, config.holdout_days, config.min_history)
    validation = split.filter(F.col("part") == "validation").select("sku", "ds", "y")
    predictions = model_output.filter(F.col("kind") == "backtest")
    ok = model_output.filter((F.col("kind") == "holdout") & (F.col("status") == "ok")).select("sku")
    scores = mape_by_sku(validation.join(ok, "sku", "left_semi"), predictions)
    modelled = routes.filter(F.col("method") == SEASONAL).select("sku")
    return modelled.join(scores, "sku", "left").select(
        "sku", "mape", F.col("mape").isNotNull().alias("scored")
    )


def forecast_demand(
    routes: DataFrame, model_output: DataFrame, last_date: dt.date, config: RunConfig = RunConfig()
) -> DataFrame:
    """All daily forecast rows: seasonal rows plus the mean fallback for short or failed SKUs."""
    fallback_skus = routes.filter(F.col("method") == FALLBACK).select("sku").unionByName(failed_fits(model_output))
    fallback_routes = routes.join(fallback_skus, "sku", "left_semi")
    fallback = mean_fallback_forecast(fallback_routes, last_date, config.horizon, config.fallback_band)
    return seasonal_forecast_rows(model_output).select(*FORECAST_COLUMNS).unionByName(fallback.select(*FORECAST_COLUMNS))


def model_evaluation(routes: DataFrame, scores: DataFrame, model_output: DataFrame) -> DataFrame:
    """One row per SKU: method (failed fits count as fallback), MAPE and MAPE in percent."""
    failed = failed_fits(model_output).withColumn("failed", F.lit(True))
    joined = routes.select("sku", "method").join(failed, "sku", "left").join(scores.select("sku", "mape"), "sku", "left")
    method = F.when(F.col("failed"), F.lit(FALLBACK)).otherwise(F.col("method"))
    mape = F.when(method == SEASONAL, F.col("mape"))
    return joined.select(
        "sku",
        mape.alias("mape"),
        method.alias("method"),
        round_half_even(mape * F.lit(100.0), 2).alias("mape_pct"),
    )


def overall_mape(evaluation: DataFrame) -> DataFrame:
    """Unweighted mean of the per-SKU errors that exist, and how many there are."""
    return evaluation.agg(F.avg("mape").alias("overall_mape"), F.count("mape").alias("scored_skus"))


# ---------------------------------------------------------------------------
# Forecasts that count days without a sale
# ---------------------------------------------------------------------------


def zero_filled(daily: DataFrame, last_date: dt.date | None = None) -> DataFrame:
    """The daily series with 0 for every day without a sale between a SKU's first and last sale, or up to ``last_date``."""
    following = F.lead("ds").over(Window.partitionBy("sku").orderBy("ds"))
    until = F.coalesce(F.date_sub("following", 1), F.lit(last_date) if last_date else F.col("ds"))
    spread = daily.withColumn("following", following).select(
        "sku", "y", F.posexplode(F.sequence("ds", until)).alias("gap", "ds")
    )
    return spread.select("sku", "ds", F.when(F.col("gap") == 0, F.col("y")).otherwise(F.lit(0.0)).alias("y"))


def zero_filled_forecast(
    daily: DataFrame,
    routes: DataFrame,
    current: DataFrame,
    last_date: dt.date,
    config: RunConfig = RunConfig(),
    fitter: Fitter | None = None,
) -> DataFrame:
    """The rows of a ``current`` forecast, forecast again with days without a sale as 0.

    Means and fits over days sold over-forecast slow sellers. Here each SKU's
    series is filled with zeros between its first and last sale before the
    mean is taken or the model fitted. SKU, day and method stay those of
    ``current``, whose forecast is kept as ``current_yhat``. A SKU whose fit on
    the filled series fails gets the mean of that series.
    """
    fitted = fit_series_models(zero_filled(daily), routes, last_date, config, fitter, backtest=False)
    modelled = seasonal_forecast_rows(fitted).drop("method")
    span = F.datediff(F.max("ds"), F.min("ds")) + 1
    means = daily.groupBy("sku").agg(F.greatest(F.sum("y") / span, F.lit(0.0)).alias("mean_y"))
    rows = current.select("sku", "ds", "method", F.col("yhat").alias("current_yhat"))
    joined = rows.join(modelled, ["sku", "ds"], "left").join(means, "sku")
    from_model = (F.col("method") == SEASONAL) & F.col("yhat").isNotNull()
    low, high = config.fallback_band

    def chosen(name: str, otherwise: F.Column) -> F.Column:
        return F.when(from_model, F.col(name)).otherwise(otherwise).alias(name)

    return joined.select(
        "sku",
        "ds",
        chosen("yhat", F.col("mean_y")),
        chosen("yhat_lower", F.col("mean_y") * low),
        chosen("yhat_upper", F.col("mean_y") * high),
        "method",
        "current_yhat",
    )


# ---------------------------------------------------------------------------
# The method that erred least
# ---------------------------------------------------------------------------

SOLD_MEAN = "sold_mean"
CALENDAR_MEAN = "calendar_mean"


def make_cutoff_fitter(cutoffs: list[dt.date], config: RunConfig, fitter: Fitter | None = None):
    """The grouped function: one SKU's model forecast of the horizon after each cutoff, in units.

    Cutoffs before the first sale are left out; a failed fit gives null.
    """
    fit = fitter or default_fitter

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sku = str(pdf["sku"].iloc[0])
        pdf = pdf.sort_values("ds", kind="stable")
        days, y = _to_days(pdf["ds"]), pdf["y"].to_numpy(dtype=float)
        rows = []
        for cutoff in cutoffs:
            end = float((cutoff - EPOCH).days)
            seen = days <= end
            if not seen.any():
                continue
            try:
                daily = fit(sku, days[seen], y[seen], config).predict(end + np.arange(1, config.horizon + 1))
                units = float(np.maximum(daily, 0.0).sum())
            except Exception:
                units = np.nan
            rows.append((sku, cutoff, units if np.isfinite(units) else None))
        return pd.DataFrame(rows, columns=["sku", "cutoff", SEASONAL])

    return run


def best_method_weekly_forecast(
    daily: DataFrame,
    last_date: dt.date,
    config: RunConfig = RunConfig(),
    weeks: int = 4,
    fitter: Fitter | None = None,
) -> DataFrame:
    """Units per SKU for the coming week from the method that erred least over the last ``weeks`` weeks.

    Each method forecasts each of these weeks from the days before it, and the
    absolute errors of the week totals are added up:

    * ``sold_mean``: the mean of the days sold, times the days of the week;
    * ``calendar_mean``: the same with days without a sale since the first sale as 0;
    * ``seasonal``: the seasonal model, for SKUs with ``min_history`` days sold
      before the first week scored.

    Errors equal to six decimals go to the method listed first. SKUs first
    sold in the last week have no score and use ``sold_mean``, as does a SKU
    whose only usable model fit fails. Each day of the series is counted once
    per cutoff in partial sums; only modelled series reach Python.
    """
    horizon = config.horizon
    cutoffs = [last_date - dt.timedelta(days=horizon * week) for week in range(weeks, -1, -1)]
    seen = F.col("ds") <= F.col("cutoff")
    after = ~seen & (F.col("ds") <= F.date_add("cutoff", horizon))
    history = (
        daily.withColumn("cutoff", F.explode(F.array(*[F.lit(cutoff) for cutoff in cutoffs])))
        .groupBy("sku", "cutoff")
        .agg(
            F.count_if(seen).alias("days_sold"),
            F.sum(F.when(seen, F.col("y"))).alias("units"),
            F.min("ds").alias("first_sale"),
            F.coalesce(F.sum(F.when(after, F.col("y"))), F.lit(0.0)).alias("actual"),
        )
        .filter(F.col("days_sold") > 0)
    )
    scored = F.col("cutoff") < F.lit(last_date)
    modelled = (
        history.filter(scored).groupBy("sku").agg(F.min("days_sold").alias("days_sold"))
        .filter(F.col("days_sold") >= config.min_history)
    )
    series = daily.join(modelled, "sku", "left_semi").select("sku", "ds", "y")
    fitted = (
        series.repartition(fit_partitions(daily.sparkSession), "sku")
        .groupBy("sku")
        .applyInPandas(make_cutoff_fitter(cutoffs, config, fitter), f"sku string, cutoff date, {SEASONAL} double")
    )
    calendar_days = F.datediff("cutoff", "first_sale") + 1
    forecasts = history.join(fitted, ["sku", "cutoff"], "left").withColumns(
        {
            SOLD_MEAN: F.lit(float(horizon)) * F.col("units") / F.col("days_sold"),
            CALENDAR_MEAN: F.lit(float(horizon)) * F.col("units") / calendar_days,
        }
    )
    methods = [SOLD_MEAN, CALENDAR_MEAN, SEASONAL]

    def error(method: str) -> F.Column:
        total = F.sum(F.when(scored, F.abs(F.col(method) - F.col("actual"))))
        return F.when(F.count(method) == F.count(F.lit(1)), total).alias(f"{method}_error")

    per_sku = forecasts.groupBy("sku").agg(
        F.count_if(scored).cast("int").alias("weeks_scored"),
        *[error(method) for method in methods],
        *[F.max(F.when(~scored, F.col(method))).alias(method) for method in methods],
    )
    rounded = {method: F.round(f"{method}_error", 6) for method in methods}
    smallest = F.least(*rounded.values())
    best = F.coalesce(*[F.when(rounded[method] == smallest, F.lit(method)) for method in methods], F.lit(SOLD_MEAN))
    chosen = F.coalesce(*[F.when(F.col("method") == method, F.col(method)) for method in methods])
    return per_sku.withColumn("method", best).select(
        "sku",
        "weeks_scored",
        *[f"{method}_error" for method in methods],
        "method",
        weekly_units_from(chosen).alias("predicted_qty_week"),
    )
