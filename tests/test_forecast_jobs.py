"""Forecast jobs: released rounds, family selection, region backtest, written-file checks."""

from __future__ import annotations

import datetime as dt

import pytest

from shopcast.operators import evaluate
from shopcast.plans import forecasting
from shopcast.session import scratch_path


def _file(revenue: float, cogs: float, header="Date,Revenue,COGS", days=range(548), end="\n") -> str:
    first = dt.date(2023, 1, 1)
    return end.join([header, *(f"{first + dt.timedelta(d)},{revenue},{cogs}" for d in days)]) + end


def test_only_rounds_with_two_valid_files_are_released(spark):
    # Made-up deliveries: round 1 and 2 are valid, every other one has one faulty file.
    good, swapped = _file(10.0, 5.0), [1, 0, *range(2, 548)]
    faulty = [_file(1, 1, "Date,COGS,Revenue"), _file(1, 1, days=range(547)), _file(1, 1, days=swapped), _file(-1, 1),
              good.replace("10.0", "", 1), good.replace("10.0", "NA", 1), "", "Date,Revenue,COGS\n", _file(1, 1, days=[0, *range(547)])]
    rounds = [(1, good, _file(20.0, 7.0, end="\r\n")), (2, good, good), *((3 + i, *((f, good) if i % 2 else (good, f))) for i, f in enumerate(faulty))]
    root, out = scratch_path(spark, "test-rounds"), scratch_path(spark, "test-release")
    spark.createDataFrame(rounds, "round_id long, first_csv string, second_csv string").write.parquet(f"{root}/forecast_rounds.parquet")
    rows = forecasting.forecast_round_release(spark, root, out).collect()
    assert {(r["round_id"], r["Revenue"], r["COGS"]) for r in rows} == {(1, 13.0, 5.0), (2, 10.0, 5.0)}
    assert len({(r["round_id"], r["Date"]) for r in rows}) == len(rows) == 2 * 548
    checks = spark.read.parquet(f"{out}/file_checks").collect()
    assert len(checks) == 2 * len(rounds) and sum(not r["valid"] for r in checks) == len(faulty)


def test_the_family_that_rolls_forward_best_is_carried(spark, sf001):
    out = scratch_path(spark, "test-selection")
    rows = forecasting.forecast_selection_job(spark, sf001, out, families=("linear", "ridge")).collect()
    assert {(r["target"], r["model"]) for r in rows} == {(t, m) for t in ("revenue", "cogs") for m in ("linear", "ridge", "baseline")}
    best = min((r for r in rows if r["target"] == "revenue" and r["model"] != "baseline"), key=lambda r: r["rmse"])
    assert {r["model"] for r in rows if r["carried"]} == {best["model"]}
    assert spark.read.option("header", True).csv(f"{out}/forecast").count() == 548


def test_regions_are_scored_on_the_same_days_in_both_modes(spark, sf001):
    rows = forecasting.region_forecast_backtest(spark, sf001).collect()
    days = {}
    for r in rows:
        days.setdefault((r["region"], r["target"]), []).append(r["n"])
    assert days and all(len(n) == 2 and n[0] == n[1] > 0 for n in days.values())


def test_a_written_forecast_is_checked_by_its_own_header(spark):
    template = spark.createDataFrame([(1, dt.date(2023, 1, 1))], "position int, date date")
    path = scratch_path(spark, "test-swapped")
    spark.createDataFrame([("2023-01-01", 5.0, 9.0)], "Date string, COGS double, Revenue double").write.option("header", True).csv(path)
    checks = evaluate.forecast_checks(forecasting._read_forecast_csv(spark, path), template)
    row = checks.collect()[0]
    assert not row["columns_match"] and row["revenue_mean"] == 9.0
    with pytest.raises(ValueError, match="columns_match"):
        evaluate.require_valid(checks)


def test_two_given_forecasts_are_blended(spark, sf001):
    template = forecasting._horizon(spark, sf001)
    paths = []
    for revenue, cogs in ((10.0, 5.0), (20.0, 7.0)):
        paths.append(scratch_path(spark, "test-given"))
        rows = template.orderBy("position").selectExpr("date as Date", f"{revenue}D as Revenue", f"{cogs}D as COGS")
        rows.coalesce(1).write.option("header", True).csv(paths[-1])
    rows = forecasting.blend_and_validate_submission(spark, sf001, sources=tuple(paths)).collect()
    assert len(rows) == 548 and {(r["Revenue"], r["COGS"]) for r in rows} == {(13.0, 5.0)}
