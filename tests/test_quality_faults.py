"""Profiles find injected faults; CSV reports round-trip; forecasts clip and round like NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np

from shopcast.functions.rounding import clip_round
from shopcast.operators import metrics
from shopcast.session import scratch_path
from shopcast.sources.sinks import report_sink
from shopcast.sources.tables import SCHEMAS, csv_scan


def test_csv_report_round_trip(spark):
    df = spark.createDataFrame([(1, dt.date(2022, 1, 2), "x", 1.5), (2, None, None, None)],
                               "product_id long, snapshot_date date, category string, fill_rate double")
    path = report_sink(df, scratch_path(spark, "test-csv"))
    back = csv_scan(spark, path, None, ("snapshot_date",))
    rows = sorted(back.collect(), key=lambda r: r["product_id"])
    assert rows[0]["snapshot_date"] == dt.date(2022, 1, 2) and rows[1]["snapshot_date"] is None
    typed = csv_scan(spark, path, SCHEMAS["inventory"].__class__(
        [f for f in SCHEMAS["inventory"].fields if f.name in ("product_id", "snapshot_date", "category", "fill_rate")]))
    assert typed.count() == 2


def test_clip_round_matches_numpy(spark):
    vals = [-1.5, 0.125, 2.675, 1.005, 10.0 / 3, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r["x"] for r in clip_round(df, ["x"]).collect()]
    want = [None if v is None else float(np.round(max(v, 0.0), 2)) for v in vals]
    assert got == want


def test_csv_and_parquet_hold_the_same_labels(spark):
    # Made-up labels with line breaks, quotes and commas.
    rows = [(1, 'a "quoted", label'), (2, "two\nlines"), (3, "NA"), (4, None)]
    path = scratch_path(spark, "test-dirty-csv")
    df = spark.createDataFrame(rows, "product_id long, category string")
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    back = csv_scan(spark, path, df.schema).orderBy("product_id").collect()
    assert [tuple(r) for r in back] == [*rows[:2], (3, None), (4, None)]


def test_returns_of_products_never_sold_are_ignored(spark):
    """Both made-up products belong to one group, but only the first was ever sold."""
    products = spark.createDataFrame([(1, "A", "x", "S"), (2, "a ", "x", "s")], "product_id long, category string, segment string, size string")
    returns = spark.createDataFrame([(1, 1, 5.0), (2, 3, 7.0)], "product_id long, return_quantity int, refund_amount double")
    row, = metrics.return_rate_by_group(spark.createDataFrame([(1,), (1,)], "product_id long"), returns, products).collect()
    assert tuple(row) == ("a", "x", "s", 2, 1, 1, 5.0, 0.5)
