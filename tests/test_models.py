"""Least squares, ridge, quantiles, roll-out and leakage invariants on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.functions.trees import Trees
from shopcast.operators import features as FE
from shopcast.operators import models as MO
from shopcast.operators import rollout as RO
from shopcast.operators import timeseries as TS
from shopcast.operators.customers import rfm_scores
from shopcast.operators.forest import grow_tree
from shopcast.operators.ranking import exact_quantiles, global_rank, grouped_quantiles
from shopcast.session import scratch_path


def _frame(spark, X, y, names):
    rows = [tuple(float(v) for v in x) + (float(t),) for x, t in zip(X, y)]
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names) + ", y double")


def test_least_squares_equals_numpy(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 4))
    y = 3 + X @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(scale=0.1, size=200)
    df = _frame(spark, X, y, ["a", "b", "c", "d"])
    c, b = MO.fit_least_squares(df, ["a", "b", "c", "d"], "y")
    A = np.column_stack([np.ones(200), X])
    want = np.linalg.lstsq(A, y, rcond=None)[0]
    assert c == pytest.approx(want[0], rel=1e-9)
    assert np.allclose(b, want[1:], rtol=1e-9, atol=1e-12)


def test_least_squares_singular_takes_minimum_norm(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=100)
    X = np.column_stack([x, x, np.zeros(100)])
    y = 2 * x + 1
    c, b = MO.fit_least_squares(_frame(spark, X, y, ["a", "b", "z"]), ["a", "b", "z"], "y")
    assert b == pytest.approx([1.0, 1.0, 0.0], abs=1e-9)
    assert c == pytest.approx(1.0, abs=1e-9)


def test_ridge_equals_closed_form(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(150, 3))
    y = X @ np.array([2.0, 0.0, -1.0]) + 5
    c, b = MO.fit_least_squares(_frame(spark, X, y, ["a", "b", "c"]), ["a", "b", "c"], "y", ridge=10.0)
    Xc, yc = X - X.mean(0), y - y.mean()
    want = np.linalg.solve(Xc.T @ Xc + 10 * np.eye(3), Xc.T @ yc)
    assert np.allclose(b, want, rtol=1e-9)
    assert c == pytest.approx(y.mean() - X.mean(0) @ want, rel=1e-9)


def test_median_impute_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = MO.median_impute(df, ["x"]).collect()[0]
    assert r["median"] == 2.5 and r["nulls_filled"] == 1


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, k double")
    got = {r["feature"]: r for r in MO.standardize(df, ["x", "k"]).collect()}
    assert got["x"]["std"] == 1.0 and got["x"]["mean"] == 2.0
    assert got["k"]["std"] == 0.0 and got["k"]["scale"] == 1.0


def test_global_rank_and_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    vals = rng.integers(0, 50, size=500).astype(float)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, v double")
    ranked = global_rank(df, ["v", "id"], "r").collect()
    order = sorted(range(500), key=lambda i: (vals[i], i))
    assert {r["id"]: r["r"] for r in ranked} == {i: k + 1 for k, i in enumerate(order)}
    qs = exact_quantiles(df, "v", [0.2, 0.25, 0.5, 0.8], ("id",))
    assert qs == pytest.approx(list(np.quantile(vals, [0.2, 0.25, 0.5, 0.8])))


def test_grouped_quantiles_with_a_hot_value_match_numpy(spark):
    """One group is mostly one value, one holds a single value, one only nulls; NumPy agrees."""
    rng = np.random.default_rng(7)
    groups = {"hot": np.concatenate([np.full(700, 3.0), rng.normal(size=300)]),
              "wide": rng.normal(scale=100, size=400), "single": np.array([42.0])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("hot", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    found = [grouped_quantiles(df.repartition(n), ("g",), "v", qs) for n in (1, 5)]
    assert found[0] == found[1]
    assert set(found[0]) == {("hot",), ("wide",), ("single",)}
    for g, vs in groups.items():
        assert found[0][(g,)] == pytest.approx(list(np.quantile(vs, qs)), rel=1e-12)


def test_rfm_scores_of_no_buyers_and_of_many(spark):
    """No buyer gives no rows; 300,000 different monetary values fall into five equal bins."""
    schema = "customer_id long, recency int, frequency long, monetary double"
    assert rfm_scores(spark.createDataFrame([], schema)).count() == 0
    many = spark.range(300_000).selectExpr("id AS customer_id", "int(id % 900) AS recency", "id % 7 + 1 AS frequency", "id * 1.25 AS monetary")
    bins = {r["m"]: r["count"] for r in rfm_scores(many).groupBy("m").count().collect()}
    assert bins == {m: 60_000 for m in range(1, 6)}


def _series(spark, n=500, seed=5, gaps=True):
    rng = np.random.default_rng(seed)
    start = dt.date(2020, 1, 1)
    rows = []
    for i in range(n):
        d = start + dt.timedelta(days=i)
        rev = 100 + 0.5 * i + 20 * (d.weekday() >= 5) + rng.normal(scale=5)
        if gaps and i % 37 == 5:
            rows.append((d, None, None))
        else:
            rows.append((d, float(rev), float(rev * 0.6)))
    return spark.createDataFrame(rows, "date date, revenue double, cogs double")


def test_lags_do_not_see_the_future(spark):
    """Changing targets on or after day t leaves day t's lag and rolling features unchanged."""
    h = _series(spark, 200)
    cut = dt.date(2020, 4, 1)
    changed = h.withColumn("revenue", F.when(F.col("date") >= F.lit(cut), F.lit(1e9)).otherwise(F.col("revenue")))
    cols = ["date", *TS.PAST_FEATURES]
    a = {r["date"]: r for r in TS.past_features(h).select(*cols).where(F.col("date") <= F.lit(cut)).collect()}
    b = {r["date"]: r for r in TS.past_features(changed).select(*cols).where(F.col("date") <= F.lit(cut)).collect()}
    for d in a:
        for c in TS.PAST_FEATURES:
            if c.startswith("revenue"):
                assert a[d][c] == b[d][c] or (a[d][c] is not None and b[d][c] == pytest.approx(a[d][c])), (d, c)


def test_rollout_first_step_and_rebuild(spark):
    """The first recursive day equals the one-step prediction; later days equal a full feature rebuild."""
    h = _series(spark, 450)
    promos = spark.createDataFrame([], "promo_id string, promo_name string, promo_type string, discount_value double, "
                                   "start_date date, end_date date, applicable_category string, promo_channel string, "
                                   "stackable_flag int, min_order_value decimal(18,2)")
    feats = FE.forecast_features(h, promos, TS.horizon_dates(h, 5))
    train = TS.usable_rows(feats.where(~F.col("is_future")))
    models = {t: MO.fit_model(train, FE.ADVANCE_FEATURES, t, "ridge") for t in TS.TARGETS}
    fut = feats.where("is_future").select("date", *RO.EXOGENOUS)
    rec = {r["date"]: r for r in RO.recursive_forecast(h, fut, models).collect()}
    first_day = min(rec)
    one = models["revenue"].predict(feats.where(F.col("date") == F.lit(first_day))).collect()[0]["forecast"]
    assert rec[first_day]["revenue"] == pytest.approx(max(0.0, one), rel=1e-9)
    # Rebuild: append the predictions as history and recompute features with Spark.
    days = sorted(rec)
    extended = h
    for d in days[:-1]:
        extended = extended.unionByName(spark.createDataFrame([(d, rec[d]["revenue"], rec[d]["cogs"])],
                                                              "date date, revenue double, cogs double"))
    rebuilt = FE.forecast_features(extended, promos, spark.createDataFrame([(days[-1],)], "date date"))
    last_row = rebuilt.where(F.col("date") == F.lit(days[-1]))
    want = models["revenue"].predict(last_row).collect()[0]["forecast"]
    assert rec[days[-1]]["revenue"] == pytest.approx(max(0.0, want), rel=1e-9)


def test_exported_forest_matches_mllib(spark):
    rng = np.random.default_rng(6)
    X = rng.normal(size=(300, 3))
    y = np.where(X[:, 0] > 0, 10.0, -5.0) + X[:, 1]
    df = _frame(spark, X, y, ["a", "b", "c"])
    m = MO.fit_model(df, ["a", "b", "c"], "y", "forest", params={"numTrees": 7})
    pdf = m.predict(df).toPandas()
    local = MO.predict_exported(MO.exported({"y": m})["y"], pdf[["a", "b", "c"]].to_numpy())
    assert np.allclose(pdf["forecast"], local, rtol=1e-12, atol=1e-9)
    assert m.importances()[0] > 0.5


def test_forest_splits_are_exact(spark):
    """One made-up tree per case: the best split is found by trying all, and no leaf is smaller than allowed."""
    rng = np.random.default_rng(8)
    X, y = np.round(rng.normal(size=(3, 80)), 1), rng.normal(size=80)
    draws, order = rng.integers(0, 3, size=80).astype(float), np.argsort(X, axis=1, kind="stable")
    spread = lambda rows: float((draws[rows] * (y[rows] - np.average(y[rows], weights=draws[rows])) ** 2).sum())
    tries = [(spread(X[f] <= c) + spread(X[f] > c), f, c) for f in range(3) for c in np.unique(X[f][draws > 0])
             if min(draws[X[f] <= c].sum(), draws[X[f] > c].sum()) >= 5]
    nodes, _ = grow_tree(X, order, y, draws, 1, 5)
    _, feature, cut = min(tries)
    assert nodes["feature"][0] == feature and ((X[feature] <= nodes["threshold"][0]) == (X[feature] <= cut))[draws > 0].all()
    deep, _ = grow_tree(X, order, y, draws, 12, 5)
    tree = Trees(**deep, roots=np.array([0]), depth=12)
    leaf = tree.predict(X.T)
    for value in np.unique(leaf[draws > 0]):
        rows = (leaf == value) & (draws > 0)
        assert draws[rows].sum() >= 5 and np.average(y[rows], weights=draws[rows]) == pytest.approx(value)


def test_forest_is_the_same_however_rows_arrive_and_is_kept_when_saved(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(200, 2))
    df = _frame(spark, X, X[:, 0] + rng.normal(scale=0.1, size=200), ["a", "b"])
    fit = lambda rows, **more: MO.fit_model(rows, ["a", "b"], "y", "forest", params={"numTrees": 9} | more)
    forecast = lambda m: np.array([r["forecast"] for r in m.predict(df.coalesce(1)).orderBy("a").collect()])
    one, other = fit(df), fit(df.repartition(7))
    assert one.spark_model is None and np.allclose(forecast(one), forecast(other), rtol=1e-12)
    assert np.array_equal(forecast(MO.load_model(MO.save_model(one, scratch_path(spark, "test-forest")))), forecast(one))
    large = fit(df, held_rows=100)  # more rows than a task may hold
    assert large.spark_model is not None and np.corrcoef(forecast(large), forecast(one))[0, 1] > 0.9
    back = MO.load_model(MO.save_model(large, scratch_path(spark, "test-forest")))
    assert np.array_equal(forecast(back), forecast(large))


def test_filter_rows_and_pivot(spark):
    from shopcast.operators.reshape import filter_rows, pivot_matrix

    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, None), ("b", 1, 5.0), ("c", 3, 7.0)],
                               "k string, c int, v double")
    got = filter_rows(df, isin={"k": ["a", "b"]}, not_null=("v",), between={"c": (1, 2)}, select=["k", "v"],
                      rename={"v": "value"}).collect()
    assert sorted((r["k"], r["value"]) for r in got) == [("a", 10.0), ("b", 5.0)]
    wide = {r["k"]: r for r in pivot_matrix(df, "k", "c", "v", [1, 2, 3], ["c1", "c2", "c3"]).collect()}
    assert wide["a"]["c1"] == 10.0 and wide["a"]["c2"] is None and wide["c"]["c3"] == 7.0 and wide["b"]["c3"] is None


def test_quantiles_of_extreme_values_match_numpy(spark):
    """Values over the whole range of doubles, infinities and near-equal neighbours."""
    near = np.nextafter(1.0, 2.0)
    cases = {"wide": [-1.7e308, -1.0, 0.0, 5e-324, 1.0, near, 1.7e308], "inf": [-np.inf, 1.0, 2.0, 3.0, np.inf], "near": [1.0, near] * 9}
    df = spark.createDataFrame([(g, float(v)) for g, vs in cases.items() for v in [*vs, np.nan]], "g string, v double")
    got = grouped_quantiles(df, ("g",), "v", [0.0, 0.5, 1.0])
    assert {g[0]: v for g, v in got.items()} == {g: [min(vs), float(np.quantile(vs, 0.5)), max(vs)] for g, vs in cases.items()}


def test_ten_thousand_series_are_solved_on_the_executors(spark):
    """Each made-up series is a line of its own; one lies in several partitions, one has a null key."""
    df = spark.range(60_000).selectExpr("nullif(id % 10000, 7) AS s", "double(id div 10000) AS x").selectExpr(
        "s", "x", "coalesce(s, 0) + 2 * x * (coalesce(s, 0) % 3) AS y").repartition(5)
    rows = MO.fit_series_least_squares(df, ["x"], "y", ("s",)).collect()
    assert len(rows) == 10_000
    for r in rows:
        s = int(r["key"][0] or 0)
        assert r["intercept"] == pytest.approx(s, abs=1e-6) and r["coef"] == pytest.approx([2 * (s % 3)], abs=1e-6)
