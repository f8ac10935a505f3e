"""Exponential means of past revenue: the worked examples and a brute-force weighted sum."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from shopcast.functions.recurrences import ewm_past
from shopcast.operators import timeseries


def brute_force(values, span):
    alpha = 2.0 / (span + 1)
    out = []
    for t in range(len(values)):
        obs = [s for s in range(t) if values[s] is not None]
        if not obs:
            out.append(None)
            continue
        first = obs[0]
        w = {s: (1 - alpha) ** (t - 1 - s) * (1.0 if s == first else alpha) for s in obs}
        out.append(sum(w[s] * values[s] for s in obs) / sum(w.values()))
    return out


@pytest.mark.parametrize("values,expected", [
    ([10, 20, 30, 40], [None, 10, 12.5, 16.875]),
    ([10, None, 30, 40], [None, 10, 10, 16.153846153846153]),
])
def test_examples(values, expected):
    got = ewm_past(np.array([np.nan if v is None else v for v in values], dtype=float), 7)
    for g, e in zip(got, expected):
        assert (e is None and math.isnan(g)) or math.isclose(g, e, rel_tol=1e-12)


def test_matches_brute_force_with_gaps():
    rng = np.random.default_rng(3)
    values = [None if rng.random() < 0.2 else float(rng.integers(0, 1000)) for _ in range(300)]
    values[0] = None
    for span in (7, 30):
        got = ewm_past(np.array([np.nan if v is None else v for v in values]), span)
        want = brute_force(values, span)
        for g, w in zip(got, want):
            assert (w is None and math.isnan(g)) or math.isclose(g, w, rel_tol=1e-9)


def test_spark_frame_per_series(spark):
    start = dt.date(2021, 1, 1)
    rows = [("a", start + dt.timedelta(days=i), v) for i, v in enumerate([10.0, None, 30.0, 40.0])]
    rows += [("b", start + dt.timedelta(days=i), v) for i, v in enumerate([10.0, 20.0, 30.0, 40.0])]
    df = spark.createDataFrame(rows, "k string, date date, revenue double")
    got = {(r["k"], r["date"]): r["revenue_ewm_7"] for r in timeseries.ewm_frame(df, (7,), ("k",)).collect()}
    assert got[("b", start + dt.timedelta(days=3))] == pytest.approx(16.875)
    assert got[("a", start + dt.timedelta(days=3))] == pytest.approx(16.153846153846153)
    assert got[("a", start)] is None
