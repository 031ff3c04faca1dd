"""Comparison of result tables from Spark and DuckDB, ignoring row order."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif df[c].dtype == object:
            df[c] = df[c].map(_plain)
    return df


def _plain(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return str(v)


def frame_difference(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9) -> str | None:
    """None when both tables hold the same rows (floats within ``rtol``), else a description."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    a, b = _normalise(got), _normalise(want)
    keys = list(a.columns)
    order = dict(na_position="first", key=lambda s: s.astype(str))
    a = a.sort_values(keys, **order).reset_index(drop=True)
    b = b.sort_values(keys, **order).reset_index(drop=True)
    for c in keys:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            xa, ya = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            bad = ~((np.isnan(xa) & np.isnan(ya)) | np.isclose(xa, ya, rtol=rtol, atol=1e-9))
        else:
            bad = ~((x.isna() & y.isna()) | (x.astype(str) == y.astype(str)))
        if bad.any():
            i = int(np.where(bad)[0][0])
            return f"column {c}, {int(bad.sum())} rows differ; first: {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}"
    return None
