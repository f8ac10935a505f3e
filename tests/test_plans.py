"""Plan shape on large inputs: the order-lines join, the largest shuffle, runs once per query.

Broadcasts are turned off so the plans look as they do when no table fits
under the broadcast threshold.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from shopcast.plans import business, daily, forecasting

QUERIES = {
    "daily_signals": daily.daily_signals,
    "signal_lags": daily.signal_lags,
    "forecast_features": forecasting.forecast_features,
    "residual_histogram": forecasting.residual_histogram,
    "predictions_long": forecasting.predictions_long,
    "category_baselines": forecasting.category_baselines,
    "missing_dates": daily.missing_dates,
    "category_contribution": business.category_contribution,
}


@pytest.fixture(scope="module")
def no_broadcast(spark):
    s = spark.newSession()
    s.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return s


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_order_items_scanned_at_most_once(no_broadcast, sf001, name):
    df = QUERIES[name](no_broadcast, sf001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert buf.getvalue().count("order_items.parquet]") <= 1, name
