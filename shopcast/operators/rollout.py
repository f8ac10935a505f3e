"""Recursive multi-step forecasting of many series at once.

Time is sequential, so parallelism comes from series.  A task holds a batch
of series as arrays (series x days) and walks the horizon day by day: it
computes the lag and window features of all its series together, predicts
both targets with the fitted models, floors the predictions at 0 and feeds
them back as history.  The models travel with the tasks as plain parameters;
the calendar bounds the days of a series, and ``SERIES_PER_TASK`` the series
of a task.  Calendar and same-day promotion features of the horizon are
computed by Spark beforehand.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.operators.features import PROMO_FEATURES
from shopcast.operators.models import FittedModel, exported, predict_exported
from shopcast.operators.timeseries import CALENDAR_FEATURES, EWM_SPANS, LAGS, ROLL_WINDOWS, TARGETS

EXOGENOUS = (*CALENDAR_FEATURES, *PROMO_FEATURES)
# A decade of 200 series is about 12 MB per target and 30 MB of horizon features.
SERIES_PER_TASK = 200


class ExponentialMeans:
    """Running exponentially weighted means of several series; NaN values only age the earlier ones."""

    def __init__(self, series: int, span: int):
        self.alpha = 2.0 / (span + 1)
        self.mean, self.weight = np.full(series, np.nan), np.zeros(series)

    def add(self, values: np.ndarray) -> None:
        seen, first = ~np.isnan(values), np.isnan(self.mean)
        decayed = self.weight * (1.0 - self.alpha)
        self.weight = np.where(seen, np.where(first, 1.0, decayed + self.alpha), decayed)
        with np.errstate(invalid="ignore", divide="ignore"):
            moved = self.mean + self.alpha / self.weight * (values - self.mean)
        self.mean = np.where(seen, np.where(first, values, moved), self.mean)


def past_values(values: dict[str, np.ndarray], t: int, ewm: dict[int, ExponentialMeans]) -> dict[str, np.ndarray]:
    """The 36 past-only target features of day ``t`` for every series (rows), from the days before it."""
    out = {}
    for name in TARGETS:
        for k in LAGS:
            out[f"{name}_lag_{k}"] = values[name][:, t - k] if t >= k else np.full(len(values[name]), np.nan)
        for n in ROLL_WINDOWS:
            window = values[name][:, max(0, t - n):t]
            seen = ~np.isnan(window)
            count = seen.sum(axis=1)
            enough = count >= max(2, n // 3)
            mean = np.where(seen, window, 0.0).sum(axis=1) / np.maximum(count, 1)
            out[f"{name}_roll_mean_{n}"] = np.where(enough, mean, np.nan)
            if name == "revenue":
                squares = (np.where(seen, window - mean[:, None], 0.0) ** 2).sum(axis=1)
                out[f"revenue_roll_std_{n}"] = np.where(enough, np.sqrt(squares / np.maximum(count - 1, 1)), np.nan)
    for s in EWM_SPANS:
        out[f"revenue_ewm_{s}"] = ewm[s].mean
    return out


def roll_series(history: dict[str, np.ndarray], exogenous: np.ndarray, params: dict) -> np.ndarray:
    """Walk a horizon for a batch of series.

    ``history`` has an array (series, days) per target, aligned at the last day
    and padded with NaN before a series starts; ``exogenous`` is (series, days,
    ``EXOGENOUS``).  Returns the floored predictions: (series, days, targets).
    """
    series, past = history["revenue"].shape
    horizon = exogenous.shape[1]
    values = {t: np.hstack([history[t], np.full((series, horizon), np.nan)]) for t in TARGETS}
    ewm = {s: ExponentialMeans(series, s) for s in EWM_SPANS}
    for state in ewm.values():
        for day in history["revenue"].T:
            state.add(day)
    out = np.zeros((series, horizon, len(TARGETS)))
    for h in range(horizon):
        known = past_values(values, past + h, ewm) | {c: exogenous[:, h, i] for i, c in enumerate(EXOGENOUS)}
        for i, t in enumerate(TARGETS):
            X = np.column_stack([known[c] for c in params[t]["features"]])
            out[:, h, i] = np.maximum(0.0, predict_exported(params[t], X))
        for i, t in enumerate(TARGETS):
            values[t][:, past + h] = out[:, h, i]
        for state in ewm.values():
            state.add(out[:, h, 0])
    return out


def _places(series: np.ndarray) -> np.ndarray:
    """Each row's position within its series; the rows are sorted by series."""
    return np.arange(len(series)) - np.searchsorted(series, series)


def recursive_forecast(history: DataFrame, future: DataFrame, models: dict[str, FittedModel], keys=(),
                       series_per_task: int = SERIES_PER_TASK) -> DataFrame:
    """Forecast every series of ``future`` recursively from its ``history``.

    ``history``: keys, date, revenue, cogs (one row per calendar day, nulls
    allowed).  ``future``: keys, date and the calendar and promotion features
    (``row_index`` continuing the history's).  Returns keys, date, revenue,
    cogs with predictions floored at 0 and not rounded.
    """
    params, keys = exported(models), list(keys)
    schema = T.StructType([*[f for f in future.schema.fields if f.name in keys], T.StructField("date", T.DateType()),
                           *[T.StructField(t, T.DoubleType()) for t in TARGETS]])
    batches = math.ceil(future.select(*keys).distinct().count() / series_per_task) if keys else 1
    batch = F.pmod(F.xxhash64(*keys), F.lit(max(1, batches))) if keys else F.lit(0).cast("long")
    known = history.select(batch.alias("_batch"), *keys, "date", *[F.col(t).cast("double").alias(t) for t in TARGETS])
    # Own names keep the two sides apart where both come from one table.
    renamed = {c: f"_future_{c}" for c in (*keys, "date")}
    ahead = future.select(batch.alias("_batch"), *[F.col(c).alias(n) for c, n in renamed.items()],
                          *[F.col(c).cast("double").alias(c) for c in EXOGENOUS])

    def run(past: pd.DataFrame, coming: pd.DataFrame) -> pd.DataFrame:
        if coming.empty:
            return pd.DataFrame(columns=[*keys, "date", *TARGETS])
        past = past.reindex(columns=["_batch", *keys, "date", *TARGETS])  # a series without history has no columns
        coming = coming.rename(columns={n: c for c, n in renamed.items()})
        both = pd.concat([past, coming], ignore_index=True)
        number = both.groupby(keys, dropna=False, sort=False).ngroup().to_numpy() if keys else np.zeros(len(both), int)
        past = past.assign(_s=number[:len(past)]).sort_values(["_s", "date"])
        coming = coming.assign(_s=number[len(past):]).sort_values(["_s", "date"])
        wanted, row = np.unique(coming["_s"].to_numpy(), return_inverse=True)
        past = past[past["_s"].isin(wanted)]
        own = np.searchsorted(wanted, past["_s"].to_numpy())
        days = np.bincount(own, minlength=len(wanted))
        column = days.max() - days[own] + _places(own)
        filled = {}
        for t in TARGETS:
            filled[t] = np.full((len(wanted), days.max()), np.nan)
            filled[t][own, column] = past[t].to_numpy(dtype="float64", na_value=np.nan)
        step = _places(row)
        exogenous = np.full((len(wanted), step.max() + 1, len(EXOGENOUS)), np.nan)
        exogenous[row, step] = coming[list(EXOGENOUS)].to_numpy(dtype="float64", na_value=np.nan)
        forecast = roll_series(filled, exogenous, params)[row, step]
        return coming[[*keys, "date"]].assign(**{t: forecast[:, i] for i, t in enumerate(TARGETS)})

    return known.groupBy("_batch").cogroup(ahead.groupBy("_batch")).applyInPandas(run, schema)
