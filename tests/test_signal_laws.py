"""Laws of the composed daily queries, checked against their parts and brute-force pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from shopcast.operators import signals
from shopcast.plans import daily

SOURCES = {
    "promo": daily.promo_calendar, "inventory": daily.inventory_daily, "web": daily.web_daily,
    "orders": daily.order_daily, "returns": daily.returns_daily, "reviews": daily.reviews_daily,
    "shipments": daily.shipments_daily,
}


def _same(a, b) -> bool:
    a = None if a is None or (isinstance(a, float) and math.isnan(a)) else a
    b = None if b is None or (isinstance(b, float) and math.isnan(b)) else b
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def signal_rows(spark, sf001):
    return daily.daily_signals(spark, sf001).toPandas().sort_values("date").reset_index(drop=True)


def test_daily_signals_equal_their_sources(spark, sf001, signal_rows):
    """Each signal is its source's value on that day; absent days are 0 for counts and null otherwise."""
    dates = pd.to_datetime(signal_rows["date"])
    assert list(dates) == list(pd.date_range(dates.min(), dates.max(), freq="D"))
    for src, fn in SOURCES.items():
        picked = [(col, sig, zero) for s, col, sig, zero in signals.SIGNALS if s == src]
        part = fn(spark, sf001).select("date", *[c for c, _, _ in picked]).toPandas()
        by_date = {d: row for d, row in zip(part["date"], part.to_dict("records"))}
        for d, row in zip(signal_rows["date"], signal_rows.to_dict("records")):
            got = by_date.get(d)
            for col, sig, zero in picked:
                want = got[col] if got is not None else None
                if zero and (want is None or (isinstance(want, float) and math.isnan(want))):
                    want = 0
                assert _same(row[sig], want), (src, sig, d, row[sig], want)


def test_signal_lags_equal_pandas(spark, sf001, signal_rows):
    """Lag one and the mean of the previous seven rows with at least two values, recomputed in pandas."""
    lags = daily.signal_lags(spark, sf001).toPandas().sort_values("date").reset_index(drop=True)
    assert list(lags["date"]) == list(signal_rows["date"])
    for s in signals.SIGNAL_NAMES:
        x = signal_rows[s].astype("float64")
        want_lag = x.shift(1)
        want_mean = x.shift(1).rolling(7, min_periods=2).mean()
        np.testing.assert_allclose(lags[f"{s}_lag_1"].astype("float64"), want_lag, rtol=1e-9, equal_nan=True)
        np.testing.assert_allclose(lags[f"{s}_roll_mean_7"].astype("float64"), want_mean, rtol=1e-9,
                                   atol=1e-9, equal_nan=True)
