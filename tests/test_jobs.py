"""Writing jobs: ingest counts equal SQL, curated tables are clean, reports are written and read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopcast.plans import business


def test_category_backtest_scores_both_modes_on_the_same_days(spark, sf001):
    from shopcast.plans import forecasting

    rows = forecasting.category_forecast_backtest(spark, sf001).collect()
    lines = business._lines(spark, sf001).where(F.col("category").isNotNull())
    categories = {r[0] for r in lines.select("category").distinct().collect()}
    assert {r["category"] for r in rows} == categories
    assert len(rows) == 4 * len(categories)
    by = {(r["category"], r["target"], r["mode"]): r for r in rows}
    for c in categories:
        for t in ("revenue", "cogs"):
            one, rec = by[(c, t, "one_step")], by[(c, t, "recursive")]
            assert one["n"] == rec["n"] > 0
            for r in (one, rec):
                assert 0 <= r["mae"] <= r["rmse"] and r["r2"] <= 1
