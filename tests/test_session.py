"""Recommended runtime settings fill only what the session leaves unset; large frames are dealt into bounded tasks."""

from __future__ import annotations

import math

from shopcast import session
from shopcast.plans.customers import rfm_segments
from shopcast.plans.daily import order_daily
from shopcast.session import RECOMMENDED_CONF, apply_recommended_conf


def test_recommended_conf_keeps_explicit_settings(spark):
    s = spark.newSession()
    s.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    applied = apply_recommended_conf(s)
    assert "spark.sql.files.maxPartitionBytes" not in applied
    assert s.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    for key, value in applied.items():
        assert s.conf.get(key) == value == RECOMMENDED_CONF[key]
    assert apply_recommended_conf(s) == {}


def test_large_frames_are_dealt_into_bounded_tasks(spark, sf001, monkeypatch):
    """The same rows come out as from frames that fit into one task."""
    key = lambda r: str(r.asDict())
    whole = {q: sorted(q(spark, sf001).collect(), key=key) for q in (order_daily, rfm_segments)}
    monkeypatch.setattr(session, "DEALT_ROWS", 3_000)
    items, orders = session.deal("order_id", *(spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("order_items", "shop_orders")))
    assert items.rdd.getNumPartitions() == orders.rdd.getNumPartitions() == math.ceil(items.count() / 3_000) > 8
    for query, rows in whole.items():
        for a, b in zip(rows, sorted(query(spark, sf001).collect(), key=key), strict=True):
            assert all(x == y or math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a, b, strict=True))
