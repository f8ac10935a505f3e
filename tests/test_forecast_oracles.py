"""Baseline forecasts and their scores equal SQL statements of the same definitions (DuckDB)."""

from __future__ import annotations

import numpy as np
import pytest

from shopcast.operators import evaluate
from shopcast.plans import forecasting
from tests.oracle import duck


def test_trend_season_equals_numpy_least_squares(spark, sf001):
    """The trend + month + weekday regression equals a NumPy least-squares fit of the same design."""
    con = duck(sf001)
    days = con.execute("""
        SELECT o.order_date AS date, CAST(sum(i.quantity * i.unit_price) AS DOUBLE) AS revenue
        FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1 ORDER BY 1""").df()
    days["date"] = days["date"].dt.date
    last = days["date"].max()
    train = days[days["date"] <= last - np.timedelta64(365, "D")]
    valid = days[days["date"] > last - np.timedelta64(365, "D")]

    def design(frame, start):
        t = np.arange(start, start + len(frame), dtype=float)
        months = np.array([d.month for d in frame["date"]])
        wdays = np.array([d.weekday() for d in frame["date"]])
        cols = [np.ones(len(frame)), t] + [(months == m).astype(float) for m in range(2, 13)] + \
            [(wdays == w).astype(float) for w in range(1, 7)]
        return np.column_stack(cols)

    beta = np.linalg.lstsq(design(train, 1), train["revenue"].to_numpy(), rcond=None)[0]
    want = design(valid, len(train) + 1) @ beta
    got = {r["date"]: r["forecast"] for r in forecasting.trend_season_regression(spark, sf001)
           .where("target = 'revenue'").collect()}
    assert len(got) == len(valid)
    for d, w in zip(valid["date"], want):
        assert got[d] == pytest.approx(w, rel=1e-6, abs=1e-6)


def test_leaderboard_ranks_by_rmse_then_mae(spark, sf001):
    board = forecasting.leaderboard(spark, sf001).collect()
    for target in ("revenue", "cogs"):
        rows = sorted([r for r in board if r["target"] == target], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 7))
        assert rows[0]["carried"] and not any(r["carried"] for r in rows[1:])
        keys = [(r["rmse"], r["mae"], r["model"]) for r in rows]
        assert keys == sorted(keys)


def test_blend_fails_on_mismatched_dates(spark):
    import datetime as dt

    a = spark.createDataFrame([(dt.date(2023, 1, 1), 1.0, 1.0), (dt.date(2023, 1, 2), 2.0, 2.0)],
                              "date date, revenue double, cogs double")
    b = spark.createDataFrame([(dt.date(2023, 1, 1), 1.0, 1.0), (dt.date(2023, 1, 3), 2.0, 2.0)],
                              "date date, revenue double, cogs double")
    with pytest.raises(ValueError):
        evaluate.check_dates_match(a, b)
    evaluate.check_dates_match(a, a)


def test_blend_rounds_half_to_even(spark):
    import datetime as dt

    a = spark.createDataFrame([(dt.date(2023, 1, 1), 0.125 / 0.7, 2.675)], "date date, revenue double, cogs double")
    b = spark.createDataFrame([(dt.date(2023, 1, 1), 0.0, 9.0)], "date date, revenue double, cogs double")
    row = evaluate.blend(a, b).collect()[0]
    assert row["revenue"] == np.round(0.7 * (0.125 / 0.7), 2)
    assert row["cogs"] == np.round(2.675, 2)


def test_forecast_checks_find_faults(spark):
    import datetime as dt

    template = spark.createDataFrame([(i + 1, dt.date(2023, 1, 1) + dt.timedelta(days=i)) for i in range(3)],
                                     "position int, date date")
    good = spark.createDataFrame([(i + 1, dt.date(2023, 1, 1) + dt.timedelta(days=i), 1.0, 2.0) for i in range(3)],
                                 "position int, Date date, Revenue double, COGS double")
    r = evaluate.forecast_checks(good, template).collect()[0]
    assert r["rows"] == 3 and r["columns_match"] and r["row_count_matches"] and r["date_order_matches"]
    assert r["no_missing_values"] and r["non_negative_predictions"] and r["revenue_mean"] == 1.0
    bad = spark.createDataFrame([(1, dt.date(2023, 1, 2), -1.0, 2.0), (2, dt.date(2023, 1, 1), None, 2.0)],
                                "position int, Date date, Revenue double, COGS double")
    r = evaluate.forecast_checks(bad, template).collect()[0]
    assert not r["row_count_matches"] and not r["date_order_matches"]
    assert not r["no_missing_values"] and not r["non_negative_predictions"]
