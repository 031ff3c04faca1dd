"""Lasting changes of a SKU's share of all sales, found as the cheapest division of its weeks into levels."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.forecasting import SEASONAL, fit_partitions

SHIFT_SCHEMA = (
    "sku string, shift_date date, share_before double, share_after double, "
    "weekly_units_before double, weekly_units_after double"
)


def weekly_shares(daily: DataFrame, routes: DataFrame, last_date: dt.date) -> DataFrame:
    """Units of each modelled SKU (``y``) and of all SKUs (``t``) per week since the SKU's first sale.

    Weeks end on the last sale date and every seven days before it. Weeks in
    which nothing was sold at all are left out.
    """
    weeks_back = F.floor(F.datediff(F.lit(last_date), "ds") / 7).cast("int")
    sold = daily.groupBy("sku", weeks_back.alias("back")).agg(F.sum("y").alias("y"), F.min("ds").alias("first_sale"))
    totals = sold.groupBy("back").agg(F.sum("y").alias("t"))
    # The first whole week is the one that starts on or after the first sale.
    first = F.floor((F.datediff(F.lit(last_date), F.min("first_sale")) + 1) / 7).cast("int") - 1
    spans = sold.groupBy("sku").agg(first.alias("oldest")).filter("oldest >= 0")
    modelled = spans.join(routes.filter(F.col("method") == SEASONAL).select("sku"), "sku", "left_semi")
    weeks = modelled.select("sku", F.explode(F.sequence(F.lit(0), "oldest")).alias("back"))
    week_start = F.date_sub(F.lit(last_date), F.col("back") * 7 + 6)
    return (
        weeks.join(totals, "back")
        .join(sold.select("sku", "back", "y"), ["sku", "back"], "left")
        .select("sku", week_start.alias("week_start"), F.coalesce("y", F.lit(0.0)).alias("y"), "t")
    )


def level_starts(y: np.ndarray, t: np.ndarray, penalty: float) -> list[int]:
    """Where new levels begin in the cheapest division of the weeks.

    A level with Y units of T costs -Y ln(Y / T), so common growth or seasons
    cost nothing; each cut costs ``penalty``. Of equally cheap divisions (to a
    billionth) the one with fewer, then earlier cuts is taken.
    """
    own, all_units = np.concatenate([[0.0], np.cumsum(y)]), np.concatenate([[0.0], np.cumsum(t)])
    costs, cuts = np.zeros(len(y) + 1), [()]
    for end in range(1, len(y) + 1):
        units, total = own[end] - own[:end], all_units[end] - all_units[:end]
        level = np.where(units > 0, -units * np.log(np.where(units > 0, units / total, 1.0)), 0.0)
        ways = costs[:end] + level + np.where(np.arange(end) > 0, penalty, 0.0)
        near = np.flatnonzero(ways <= ways.min() + 1e-9 * max(1.0, abs(ways.min()))).tolist()
        divisions = [(*cuts[start], start) if start else () for start in near]
        chosen = min(range(len(near)), key=lambda place: (len(divisions[place]), divisions[place]))
        costs[end] = ways[near[chosen]]
        cuts.append(divisions[chosen])
    return list(cuts[-1])


def _shifts(penalty_factor: float):
    def run(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week_start")
        y, t = weeks["y"].to_numpy(float), weeks["t"].to_numpy(float)
        edges = [0, *level_starts(y, t, penalty_factor * np.log(len(y))), len(y)]
        levels = [(y[a:b].sum() / t[a:b].sum(), y[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
        rows = [
            (weeks["sku"].iloc[0], weeks["week_start"].iloc[cut], before[0], after[0], before[1], after[1])
            for cut, before, after in zip(edges[1:-1], levels, levels[1:], strict=False)
        ]
        names = [field.split()[0] for field in SHIFT_SCHEMA.split(", ")]
        return pd.DataFrame(rows, columns=names)

    return run


def demand_shifts(daily: DataFrame, routes: DataFrame, last_date: dt.date, penalty: float = 3.0) -> DataFrame:
    """One row per lasting change of a SKU's share of all units, with the levels before and after it.

    A change is worth a cut if it explains the weeks better by more than
    ``penalty`` times the logarithm of their number. A task holds one SKU at a
    time: one row per week.
    """
    weeks = weekly_shares(daily, routes, last_date).repartition(fit_partitions(daily.sparkSession), "sku")
    return weeks.groupBy("sku").applyInPandas(_shifts(penalty), SHIFT_SCHEMA)
