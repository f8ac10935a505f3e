"""Restocking: constant demand is forecast exactly, and every stocked product is ranked."""

from __future__ import annotations

import datetime as dt

import pytest

from shopcast.operators import restock
from shopcast.plans import forecasting
from shopcast.session import scratch_path
from shopcast.sources.tables import SCHEMAS


@pytest.mark.parametrize("days", [20, 60, 400])
def test_constant_demand(spark, days):
    # Made-up shop: product k sells k units every day; product 9 never sells.
    root, start = scratch_path(spark, "test-restock"), dt.date(2021, 1, 1)
    tables = {
        "shop_orders": [{"order_id": d, "order_date": start + dt.timedelta(d)} for d in range(days)],
        "order_items": [{"order_id": d, "product_id": k, "quantity": k} for d in range(days) for k in (1, 2, 5)],
        "inventory": [{"product_id": k, "snapshot_date": start + dt.timedelta(s), "stock_on_hand": n}
                      for k in (1, 2, 5, 9) for s, n in ((0, 0), (9, 40), (9, 30))],
    }
    for name, rows in tables.items():
        full = [tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    got = {r["product_id"]: r for r in forecasting.restock_forecast_job(spark, root).collect()}
    for k in (1, 2, 5, 9):
        assert got[k]["expected_units"] == pytest.approx(28 * k if k < 9 else 0, rel=0.01)
        assert got[k]["stock_on_hand"] == 30 and got[k]["snapshot_date"] == start + dt.timedelta(9)
    assert [got[k]["rank"] for k in (5, 2, 1, 9)] == [1, 2, 3, 4]


def test_demand_is_fitted_across_products(spark):
    # Made-up sales: product k sells k units every day.
    start, kind = dt.date(2021, 1, 1), "product_id long, date date, units double"
    daily = spark.createDataFrame([(k, start + dt.timedelta(d), float(k)) for k in (1, 4) for d in range(120)], kind)
    last = start + dt.timedelta(119)
    model = restock.fit_demand(daily, [last - dt.timedelta(28)], start)
    ahead = restock.demand_rows(daily, [last], start).select("product_id", model.alias("units")).collect()
    assert len(ahead) == 56 and all(r["units"] == pytest.approx(r["product_id"], rel=1e-6) for r in ahead)
    nothing = restock.fit_demand(daily.limit(0), [last], start)
    flat = restock.demand_rows(daily, [last], start).select("product_id", nothing.alias("units")).collect()
    assert all(r["units"] == pytest.approx(r["product_id"]) for r in flat)


def test_every_stocked_product_is_ranked(spark, odd_dir, sf001):
    for root in (odd_dir, sf001):
        rows = forecasting.restock_forecast_job(spark, root).collect()
        stocked = spark.read.parquet(f"{root}/inventory.parquet").where("product_id is not null").select("product_id").distinct().count()
        assert len(rows) == stocked and sorted(r["rank"] for r in rows) == list(range(1, stocked + 1))
