"""Boosted trees: splits, blocks, lost state, and forecasts of made-up series with a planted signal."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopcast.operators import boosting as B
from shopcast.operators import explain as X
from shopcast.operators import features as FE
from shopcast.operators import models as MO
from shopcast.operators import rollout as RO
from shopcast.operators import timeseries as TS

PROMOTIONS = ("promo_id string, promo_name string, promo_type string, discount_value double, start_date date, end_date date, "
              "applicable_category string, promo_channel string, stackable_flag int, min_order_value decimal(18,2)")


def _table(n=1500, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    x[:, 3] = rng.integers(0, 3, n)
    y = 10 * (x[:, 0] > 0.3) + 3 * np.abs(x[:, 1]) * (x[:, 3] == 1) + rng.normal(scale=0.3, size=n)
    return pd.DataFrame(np.column_stack([x, y, 5 - y]), columns=["a", "b", "unused", "d", "y", "z"]), ["a", "b", "unused", "d"]


def test_best_split_equals_trying_every_cut():
    rng = np.random.default_rng(2)
    bins, error, node = rng.integers(0, B.BINS, (3, 400)).astype("u1"), rng.normal(size=400), rng.integers(0, 2, 400)
    block = B.Block(0, bins, error, 0.0, B.Boosting(rows=1.0))
    block.catch_up([], [])
    block.node, block.levels = node, 1
    found = B.best_splits(block.histograms(), 1.0)
    for side in (0, 1):
        score = lambda rows: error[rows].sum() ** 2 / (rows.sum() + 1.0)
        own, tried = node == side, {}
        for f in range(3):
            for cut in range(B.BINS - 1):
                low = own & (bins[f] <= cut)
                if low.any() and (own & ~low).any():
                    tried[f, cut] = score(low) + score(own & ~low) - score(own)
        assert found.gain[side] == pytest.approx(max(tried.values()))
        assert tried[found.feature[side], found.cut[side]] == pytest.approx(max(tried.values()))


def test_siblings_by_subtraction_equal_counting(spark):
    pdf, _ = _table()
    bins = np.stack([np.searchsorted(np.sort(pdf[c])[::12], pdf[c]) for c in ("a", "b")]).astype("u1")
    block = B.Block(0, bins, pdf["y"].to_numpy(), 4.0, B.Boosting())
    levels = []
    for _ in range(4):
        block.catch_up([], levels)
        subtracted = block.histograms()
        block.parents = None
        assert np.allclose(subtracted, block.histograms(), atol=1e-8)
        levels.append(B.best_splits(subtracted, 1.0))


def test_several_blocks_give_the_trees_of_one(spark):
    pdf, names = _table()
    pdf.loc[::50, "z"] = np.nan
    df, setup = spark.createDataFrame(pdf), B.Boosting(rounds=3, rate=0.5, rows=1.0, columns=0.75)
    one, many = (B.fit_boosted(df, names, ("y", "z"), setup, n) for n in (10_000, 400))
    for t in ("y", "z"):
        rows = pdf[names].to_numpy()
        assert np.allclose(one[t][0].predict(rows), many[t][0].predict(rows))
        assert np.allclose(one[t][1], many[t][1]) and one[t][1].argmax() == 0


def test_a_lost_block_is_rebuilt_from_the_trees():
    """A task on another executor starts from the written rows and the trees so far."""
    pdf, _ = _table()
    bins = np.stack([np.searchsorted(np.sort(pdf[c])[::12], pdf[c]) for c in ("a", "b")]).astype("u1")
    setup, new = B.Boosting(rounds=5), lambda: B.Block(0, bins, pdf["y"].to_numpy(), 4.0, B.Boosting(rounds=5))
    kept = new()

    def find(trees, levels):
        kept.catch_up(trees["y"], levels["y"])
        other = new()
        other.catch_up(trees["y"], levels["y"])
        sums = kept.histograms()
        assert np.allclose(sums, other.histograms(), atol=1e-8)
        return {"y": B.best_splits(sums, setup.penalty)}

    B.boost(find, ("y",), setup)


def test_odd_training_rows(spark):
    """Constant labels and features, a single row, and a target without values."""
    df = spark.createDataFrame([(1.0, 2.0, 7.0, None)] * 5, "a double, b double, y double, z double")
    fitted = B.fit_boosted(df, ["a", "b"], ("y", "z"), B.Boosting(rounds=2))
    assert fitted["y"][0].predict(np.array([[1.0, 2.0], [9.0, 9.0]])).tolist() == [7.0, 7.0]
    assert fitted["z"][0].predict(np.ones((1, 2))).tolist() == [0.0]
    single = B.fit_boosted(df.limit(1), ["a"], ("y",), B.Boosting(rounds=1))
    assert single["y"][0].predict(np.ones((1, 1))).tolist() == [7.0]


@pytest.fixture(scope="module")
def planted(spark):
    """Features of a made-up daily series with a trend, weekdays and noise, and its last 200 days held out."""
    rng, start = np.random.default_rng(9), dt.date(2018, 1, 1)
    revenue = [500 + 0.4 * i + 90 * ((start + dt.timedelta(i)).weekday() >= 5) + float(rng.normal(scale=8)) for i in range(1100)]
    rows = [(start + dt.timedelta(i), r, 0.6 * r) for i, r in enumerate(revenue)]
    feats = FE.forecast_features(spark.createDataFrame(rows, "date date, revenue double, cogs double"), spark.createDataFrame([], PROMOTIONS))
    cached = TS.usable_rows(feats).cache()
    cut = F.col("date") < F.lit(rows[900][0])
    return cached.where(cut).cache(), cached.where(~cut).cache(), revenue


def _rmse(rows):
    return np.sqrt(np.mean([(r["revenue"] - r["forecast"]) ** 2 for r in rows]))


@pytest.fixture(scope="module")
def boosted(planted):
    return MO.fit_models(planted[0], FE.ADVANCE_FEATURES, TS.TARGETS, "boosted", params={"rounds": 80, "rate": 0.15})


def test_boosting_beats_the_30_day_mean_on_a_planted_series(planted, boosted):
    train, valid, revenue = planted
    rows = boosted["revenue"].predict(valid).collect()
    flat = np.mean(revenue[870:900])
    assert len(rows) == 200 and _rmse(rows) < 0.7 * np.sqrt(np.mean([(r["revenue"] - flat) ** 2 for r in rows]))
    ahead = valid.select("date", *RO.EXOGENOUS)
    rolled = {r["date"]: r["revenue"] for r in RO.recursive_forecast(train.select("date", "revenue", "cogs"), ahead, boosted).collect()}
    assert np.sqrt(np.mean([(r["revenue"] - rolled[r["date"]]) ** 2 for r in rows])) < np.sqrt(np.mean([(r["revenue"] - flat) ** 2 for r in rows]))


def test_a_forest_stays_in_range_and_beats_the_train_mean(planted):
    train, valid, _ = planted
    low, high, mean = train.agg(F.min("revenue"), F.max("revenue"), F.avg("revenue")).first()
    rows = MO.fit_model(train, FE.ADVANCE_FEATURES, "revenue", "forest", params={"numTrees": 20, "maxDepth": 8}).predict(valid).collect()
    assert all(low - 1e-6 <= r["forecast"] <= high + 1e-6 for r in rows)
    assert _rmse(rows) < np.sqrt(np.mean([(r["revenue"] - mean) ** 2 for r in rows]))


def test_explanations_find_the_planted_feature(spark):
    pdf, names = _table()
    df = spark.createDataFrame(pdf.assign(date=range(len(pdf))))
    m = MO.fit_model(df, names, "y", "boosted", params={"rounds": 40, "rate": 0.2, "columns": 1.0, "depth": 2})
    first = X.feature_importance({"y": m}).where("rank = 1").first()
    assert first["feature"] == "a" and sum(m.importances()) == pytest.approx(1.0)
    only = MO.fit_model(df, ["a", "unused"], "y", "linear")
    only.coef = np.array([only.coef[0], 0.0])
    for model in (m, only):
        rises = {r["feature"]: r["permutation_importance_mean"] for r in X.permutation_importance(model, df).collect()}
        assert max(rises, key=rises.get) == "a" and set(rises) == set(model.features)
        split_on = set(model.features) - {"unused"} if model is only else {model.features[i] for i in np.flatnonzero(m.importances())}
        assert all((rises[f] != 0) == (f in split_on) for f in rises)


def test_trees_of_a_feature_hold_all_that_depends_on_it(spark):
    """Re-scoring only the trees that split on a changed feature gives the whole model's prediction."""
    pdf, names = _table(300)
    trees = MO.fit_model(spark.createDataFrame(pdf), names, "y", "boosted", params={"rounds": 10, "rate": 0.3}).trees
    plain = pdf[names].to_numpy()
    for j, roots in enumerate(trees.trees_of(len(names))):
        moved = plain.copy()
        moved[:, j] = plain[::-1, j]
        change = (trees.contributions(moved, roots) - trees.contributions(plain, roots)).sum(axis=1)
        assert np.allclose(trees.predict(plain) + change, trees.predict(moved))


def test_saved_trees_predict_the_same(spark, planted, boosted, tmp_path):
    back = MO.load_model(MO.save_model(boosted["revenue"], f"{tmp_path}/model"))
    a, b = (np.array([r["forecast"] for r in m.predict(planted[1]).orderBy("date").collect()]) for m in (boosted["revenue"], back))
    assert np.array_equal(a, b) and back.manifest() == boosted["revenue"].manifest()


def test_series_in_one_batch_do_not_affect_each_other(spark, planted, boosted):
    """Series of different lengths, one without history, give the same forecasts alone and together."""
    train, valid, _ = planted
    history = train.select("date", "revenue", "cogs")
    parts = [history.where(F.col("date") >= F.lit(d)).select(F.lit(k).alias("k"), "date", (F.col("revenue") * f).alias("revenue"), "cogs")
             for k, d, f in (("a", "2018-01-01", 1.0), ("b", "2020-05-01", 0.5), (None, "2019-01-01", 2.0))]
    together = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ahead = valid.limit(9).select("date", *RO.EXOGENOUS)
    keys = spark.createDataFrame([("a",), ("b",), (None,), ("new",)], "k string")
    future = keys.join(F.broadcast(ahead), F.lit(True))
    as_rows = lambda df: {(r["k"], r["date"]): (r["revenue"], r["cogs"]) for r in df.collect()}
    whole = as_rows(RO.recursive_forecast(together, future, boosted, ("k",)))
    split = as_rows(RO.recursive_forecast(together, future, boosted, ("k",), series_per_task=1))
    assert len(whole) == 36 and whole.keys() == split.keys()
    assert all(whole[k] == pytest.approx(split[k], rel=1e-9) for k in whole)


def test_splits_do_not_keep_their_histograms():
    sums = np.random.default_rng(3).random((2, 4, 10, B.BINS))
    split = B.best_splits(sums, 1.0)
    held = sum((a if a.base is None else a.base).nbytes for a in (split.feature, split.cut, split.gain, split.left, split.whole))
    assert held < 2_000
