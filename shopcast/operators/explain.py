"""Explaining fitted forecast models: importances, permutation importance, partial dependence.

Permutation importance scores each row and its shuffled partner once per
repeat, and re-evaluates only what depends on the shuffled feature.  Partial
dependence pins a feature by exploding a small literal grid on each row.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.operators.models import FittedModel, exported
from shopcast.session import materialize

# Rows scored at a time for every feature.
HELD_ROWS = 2_000


def feature_importance(models: dict[str, FittedModel], top: int = 15) -> DataFrame:
    """Tree importances normalised to 1, else absolute standardised coefficients, else zeros; ranked."""
    rows = [(target, f, float(v)) for target, m in models.items() for f, v in zip(m.features, m.importances())]
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame(rows, "target string, feature string, importance double")
    w = Window.partitionBy("target").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w)).withColumn("top15", F.col("rank") <= top)


def _with_row_id(rows: DataFrame, order_col: str = "date") -> DataFrame:
    # Rows are the day-grain training set of one series, bounded by the calendar.
    return rows.withColumn("_rid", F.row_number().over(Window.orderBy(order_col)) - 1)


def _spread(df: DataFrame) -> DataFrame:
    """Deal few rows that are costly to score to as many tasks as a shuffle has."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def permutation_importance(model: FittedModel, rows: DataFrame, repeats: int = 5, seed: int = 2026,
                           order_col: str = "date") -> DataFrame:
    """Mean and population deviation of the RMSE rise when one feature is shuffled across rows.

    For repeat r the rows are put in a seeded random order; row i takes the
    feature value of the row at position i of that order.  Both rows travel
    together once per repeat, and each feature changes only the part of the
    prediction that depends on it: of a tree model, the trees that split on it.
    So a feature the model ignores gets exactly 0.
    """
    feats, target = list(model.features), model.target
    base = _with_row_id(rows.select(order_col, target, *feats), order_col)
    own = model.prepare(base).select("_rid", F.col(target).cast("double").alias("_y"),
                                     F.array(*[F.col(c).cast("double") for c in feats]).alias("_x"))
    perms = [base.select("_rid").withColumn("_pos", F.row_number().over(Window.orderBy(F.rand(seed + r), "_rid")) - 1)
             .select(F.lit(r).alias("_rep"), F.col("_pos").alias("_rid"), F.col("_rid").alias("_src")) for r in range(repeats)]
    other = own.select(F.col("_rid").alias("_src"), F.col("_x").alias("_s"))
    pairs = own.join(functools.reduce(DataFrame.unionByName, perms), "_rid").join(other, "_src")
    params, width = exported({target: model})[target], len(feats)

    def errors(batches):
        trees = params["trees"]
        index = None if trees is None else [np.searchsorted(trees.roots, roots) for roots in trees.trees_of(width)]
        for b in batches:
            for at in range(0, len(b), HELD_ROWS):
                part = b.slice(at, HELD_ROWS)
                matrix = lambda c: part[c].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                X, S, y = matrix("_x"), matrix("_s"), part["_y"].to_numpy(zero_copy_only=False)
                each = None if trees is None else trees.contributions(X)
                before = params["intercept"] + X @ np.array(params["coef"]) if trees is None else trees.base + each.sum(axis=1)
                repeat, n = np.unique(part["_rep"].to_numpy(), return_inverse=True)
                squared = lambda forecast: np.bincount(n, (y - forecast) ** 2)
                for j in range(width):
                    after = before
                    if trees is None:
                        after = before + params["coef"][j] * (S[:, j] - X[:, j])
                    elif len(index[j]):
                        moved = X.copy()
                        moved[:, j] = S[:, j]
                        after = before + (trees.contributions(moved, trees.roots[index[j]]) - each[:, index[j]]).sum(axis=1)
                    yield pa.RecordBatch.from_pydict({"_rep": pa.array(repeat, pa.int32()), "_j": pa.array([j] * len(repeat), pa.int32()),
                                                      "n": np.bincount(n), "after": squared(after), "before": squared(before)})

    sums = _spread(pairs.select("_rep", "_y", "_x", "_s")).mapInArrow(errors, "_rep int, _j int, n long, after double, before double")
    rises = sums.groupBy("_j", "_rep").agg((F.sqrt(F.sum("after") / F.sum("n")) - F.sqrt(F.sum("before") / F.sum("n"))).alias("_rise"))
    names = F.array(*[F.lit(c) for c in feats])
    out = rises.groupBy("_j").agg(F.avg("_rise").alias("permutation_importance_mean"),
                                  F.stddev_pop("_rise").alias("permutation_importance_std"))
    return out.select(F.lit(target).alias("target"), F.element_at(names, F.col("_j") + 1).alias("feature"),
                      "permutation_importance_mean", "permutation_importance_std")


def pd_grid(rows: DataFrame, feature: str, size: int = 30) -> list[float]:
    """``size`` evenly spaced values between the 5th and 95th percentile, or the distinct values if fewer."""
    stats = rows.agg(F.count_distinct(F.col(feature)).alias("nd"),
                     F.percentile(F.col(feature).cast("double"), F.array(F.lit(0.05), F.lit(0.95))).alias("q")).collect()[0]
    if stats["nd"] < size:
        return sorted(float(r[0]) for r in rows.select(F.col(feature).cast("double")).where(
            F.col(feature).isNotNull()).distinct().collect())
    lo, hi = stats["q"]
    return [float(x) for x in np.linspace(lo, hi, size)]


def partial_dependence(model: FittedModel, rows: DataFrame, features, size: int = 30) -> DataFrame:
    """Mean prediction over all rows with one feature pinned at each grid value."""
    parts, rows = [], materialize(_spread(rows.select(*model.features)), "dependence-rows")
    for feat in features:
        grid = pd_grid(rows, feat, size)
        if not grid:
            continue
        pinned = rows.withColumn("grid_value", F.explode(F.array(*[F.lit(v) for v in grid]))).withColumn(
            feat, F.col("grid_value"))
        parts.append(model.predict(pinned).groupBy("grid_value").agg(F.avg("forecast").alias("mean_prediction"))
                     .select(F.lit(model.target).alias("target"), F.lit(feat).alias("feature"), "grid_value",
                             "mean_prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
