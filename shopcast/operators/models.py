"""Forecast models: imputation, scaling, least squares, ridge, random forest and boosted trees.

Training sets are day-grain (one row per series and day), so they are small
even when the raw tables are not.  Least squares and ridge are solved from
sufficient statistics: every partition adds up its cross-products, and only
p x p systems are solved, those of many series on the executors.  Boosted trees
come from ``boosting`` and forests from ``forest``; forests of more rows than
one task should hold are MLlib estimators.  A fitted model also exports its
parameters (tree nodes or coefficients) so a roll-out task can evaluate it
without Spark.
"""

from __future__ import annotations

import dataclasses
import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.trees import Trees
from shopcast.operators.boosting import BLOCK_ROWS, Boosting, fit_boosted
from shopcast.operators.forest import HELD_ROWS, fit_forest
from shopcast.session import run_concurrently, scratch_path

SEED = 2026

# Estimator presets: (family, stage) -> parameters.
PRESETS = {
    "forest": dict(numTrees=300, maxDepth=12, minInstancesPerNode=5, featureSubsetStrategy="all"),
    "forest_final": dict(numTrees=400, maxDepth=14, minInstancesPerNode=4, featureSubsetStrategy="all"),
    "boosted": dict(rounds=500, depth=4, rate=0.03, rows=0.85, columns=0.85),
    "boosted_final": dict(rounds=600, depth=4, rate=0.03, rows=0.90, columns=0.90),
}
RIDGE_ALPHA = 10.0
# Partitions of an MLlib forest's training rows; raise it (``params={"partitions": n}``) for very many series.
TREE_PARTITIONS = 4


# ---------------------------------------------------------------- imputation and scaling

def median_impute(train: DataFrame, cols) -> DataFrame:
    """Exact training medians (mean of the two middle values) and the nulls they replace."""
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.median(F.col(c).cast("double")).alias(f"m{i}"), F.count_if(F.col(c).isNull()).alias(f"n{i}")]
    a = train.agg(*aggs)
    return a.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("median"), F.col(f"n{i}").cast("bigint")
                 .alias("nulls_filled")) for i, c in enumerate(cols)])).alias("s")).select("s.*")


def apply_medians(df: DataFrame, medians: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
                           for c, m in medians.items()})


def standardize(train: DataFrame, cols) -> DataFrame:
    """Training mean and population deviation per feature; scale is 1 where the deviation is 0."""
    cols = list(cols)
    a = train.agg(*[x for i, c in enumerate(cols) for x in
                    (F.avg(F.col(c)).alias(f"a{i}"), F.stddev_pop(F.col(c)).alias(f"s{i}"))])
    df = a.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("std"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")
    return df.withColumn("scale", F.when((F.col("std") == 0) | F.col("std").isNull(), F.lit(1.0))
                         .otherwise(F.col("std")))


# ---------------------------------------------------------------- least squares from sufficient statistics

def _solve(sxx: np.ndarray, sxy: np.ndarray, ridge: float) -> np.ndarray:
    p = sxx.shape[0]
    if ridge > 0:
        return np.linalg.solve(sxx + ridge * np.eye(p), sxy)
    return np.linalg.lstsq(sxx, sxy, rcond=None)[0]


def _gram_partials(df: DataFrame, features, label: str, groups=()) -> DataFrame:
    """Per partition and group (``key``, as text): row count, sums, and cross-product sums of the features and the label."""
    feats = list(features)
    p = len(feats)
    data = df.select(*[F.col(g).cast("string").alias(f"_g{i}") for i, g in enumerate(groups)],
                     *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(feats)],
                     F.col(label).cast("double").alias("_y"))
    gcols = [f"_g{i}" for i in range(len(groups))]
    xcols = [f"x{i}" for i in range(p)]

    def partials(batches):
        acc = {}
        for pdf in batches:
            for key, part in (pdf.groupby(gcols, dropna=False) if gcols else [((), pdf)]):
                key = key if isinstance(key, tuple) else (key,)
                X = part[xcols].to_numpy(dtype="float64")
                y = part["_y"].to_numpy(dtype="float64")
                n, sx, sy, sxx, sxy, syy = acc.get(key, (0, 0.0, 0.0, 0.0, 0.0, 0.0))
                acc[key] = (n + len(y), sx + X.sum(axis=0), sy + y.sum(), sxx + X.T @ X, sxy + X.T @ y,
                            syy + y @ y)
        rows = [{"key": list(k) if gcols else [], "n": int(v[0]), "sx": np.ravel(v[1]).tolist(), "sy": float(v[2]),
                 "sxx": np.ravel(v[3]).tolist(), "sxy": np.ravel(v[4]).tolist(), "syy": float(v[5])}
                for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=["key", "n", "sx", "sy", "sxx", "sxy", "syy"])

    schema = "key array<string>, n long, sx array<double>, sy double, sxx array<double>, sxy array<double>, syy double"
    return data.mapInPandas(partials, schema)


def _solve_sums(rows: pd.DataFrame, p: int, ridge: float) -> tuple[float, np.ndarray] | None:
    """Intercept and coefficients from added partial sums; None without rows."""
    rows = rows[rows["n"] > 0]
    if rows.empty:
        return None
    total = lambda c: np.sum(np.stack([np.asarray(v, float) for v in rows[c]]), axis=0)
    n, sx, sy, sxx, sxy = rows["n"].sum(), total("sx"), rows["sy"].sum(), total("sxx").reshape(p, p), total("sxy")
    xm, ym = sx / n, sy / n
    b = _solve(sxx - n * np.outer(xm, xm), sxy - n * xm * ym, ridge)
    return float(ym - xm @ b), b


def fit_least_squares(df: DataFrame, features, label: str, ridge: float = 0.0) -> tuple[float, np.ndarray] | None:
    """(intercept, coefficients) minimising sum (y - c - x.b)^2 + ridge |b|^2 with an unpenalised intercept.

    The system is centred on the means; with ridge = 0 and a singular system the
    minimum-norm solution is taken.  Without rows there is none.  One p x p
    partial per partition reaches the driver.
    """
    return _solve_sums(_gram_partials(df, features, label).toPandas(), len(features), ridge)


def fit_series_least_squares(df: DataFrame, features, label: str, groups, ridge: float = 0.0) -> DataFrame:
    """The same for every series: its ``key`` (the groups' values as an array of text), ``intercept`` and ``coef``.

    Partial sums are added and solved per series on the executors.
    """
    p = len(features)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        found = _solve_sums(rows, p, ridge)
        solved = [] if found is None else [{"key": rows["key"].iloc[0], "intercept": found[0], "coef": found[1].tolist()}]
        return pd.DataFrame(solved, columns=["key", "intercept", "coef"])

    return _gram_partials(df, features, label, groups).groupBy("key").applyInPandas(
        solve, "key array<string>, intercept double, coef array<double>")


def linear_prediction(features, intercept: float, coef) -> F.Column:
    expr = F.lit(float(intercept))
    for c, b in zip(features, coef):
        expr = expr + F.col(c).cast("double") * F.lit(float(b))
    return expr


# ---------------------------------------------------------------- fitted models

@dataclasses.dataclass
class FittedModel:
    """A model for one target: imputation (and scaling) followed by a regressor."""
    family: str
    target: str
    features: tuple
    medians: dict
    train_rows: int
    seed: int = SEED
    means: dict | None = None
    scales: dict | None = None
    intercept: float | None = None
    coef: np.ndarray | None = None
    spark_model: object = None
    trees: Trees | None = None
    gains: list | None = None
    params: dict | None = None

    def prepare(self, df: DataFrame) -> DataFrame:
        """Impute with training medians and, for linear families, standardise."""
        out = apply_medians(df, self.medians)
        if self.means is not None:
            out = out.withColumns({c: (F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c]) for c in self.features})
        return out

    def predict(self, df: DataFrame, name: str = "forecast") -> DataFrame:
        """``df`` plus a ``name`` column of predictions.

        Feature columns come back imputed (and scaled for linear families).
        """
        prep = self.prepare(df)
        if self.coef is not None:
            return prep.withColumn(name, linear_prediction(self.features, self.intercept, self.coef))
        if self.spark_model is None:
            return prep.withColumn(name, self._tree_prediction())
        assembled = VectorAssembler(inputCols=list(self.features), outputCol="_features").transform(prep)
        model = self.spark_model.copy()
        model.setFeaturesCol("_features").setPredictionCol(name)
        return model.transform(assembled).drop("_features")

    def _tree_prediction(self) -> F.Column:
        trees, width = self.trees, len(self.features)

        @F.arrow_udf("double")
        def predicted(rows: pa.Array) -> pa.Array:
            return pa.array(trees.predict(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)))

        return predicted(F.array(*[F.col(c).cast("double") for c in self.features]))

    def importances(self) -> np.ndarray:
        """The trees' own importances, normalised to 1; else absolute standardised coefficients."""
        if self.coef is not None:
            return np.abs(np.array(self.coef, dtype=float))
        vals = np.array(self.gains if self.spark_model is None else self.spark_model.featureImportances.toArray(), dtype=float)
        return vals / vals.sum() if vals.sum() > 0 else vals

    def export(self) -> dict:
        """Parameters for evaluation outside Spark (roll-out tasks)."""
        return {"family": self.family, "features": list(self.features), "medians": self.medians,
                "means": self.means, "scales": self.scales, "intercept": self.intercept,
                "coef": None if self.coef is None else [float(x) for x in self.coef],
                "trees": self.trees}

    def manifest(self) -> dict:
        return {"family": self.family, "target": self.target, "seed": self.seed,
                "feature_count": len(self.features), "features": list(self.features),
                "train_rows": self.train_rows, "params": self.params or {}}


def _train_frame(train: DataFrame, features, target: str, medians: dict, partitions: int) -> DataFrame:
    """Imputed, assembled, cached training rows.

    MLlib samples rows by partition and position.  So rows are dealt to a fixed
    number of partitions by their values and sorted there, and the same rows
    give the same trees however they arrive.
    """
    prep = apply_medians(train.select(*features, F.col(target).cast("double").alias("label")), medians)
    dealt = prep.repartition(partitions, *features).sortWithinPartitions(*features, "label")
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(dealt).select("features", "label").cache()


def _collect_medians(train: DataFrame, features) -> dict:
    return {r["feature"]: r["median"] for r in median_impute(train, features).collect()}


def fit_model(train: DataFrame, features, target: str, family: str, stage: str = "", seed: int = SEED,
              params: dict | None = None) -> FittedModel:
    """Fit one model for ``target``: 'linear', 'ridge', 'forest' or 'boosted' (``stage='final'`` presets)."""
    features = tuple(features)
    train = train.where(F.col(target).isNotNull())
    medians = _collect_medians(train, features)
    if family in ("linear", "ridge"):
        imputed = apply_medians(train, medians)
        sc = {r["feature"]: (r["mean"], r["scale"]) for r in standardize(imputed, features).collect()}
        means = {c: float(sc[c][0]) for c in features}
        scales = {c: float(sc[c][1]) for c in features}
        scaled = imputed.withColumns({c: (F.col(c) - F.lit(means[c])) / F.lit(scales[c]) for c in features})
        ridge = (params or {}).get("alpha", RIDGE_ALPHA) if family == "ridge" else 0.0
        intercept, coef = fit_least_squares(scaled, features, target, ridge)
        n = train.count()
        return FittedModel(family, target, features, medians, n, seed, means, scales, intercept, coef,
                           params={"alpha": ridge})
    if family == "boosted":
        return fit_models(train, features, (target,), family, stage, seed, params)[target]
    p, n = _preset(family, stage, params), train.count()
    partitions, held = p.pop("partitions", TREE_PARTITIONS), p.pop("held_rows", HELD_ROWS)
    if 0 < n <= held and p["featureSubsetStrategy"] == "all":
        medians = {c: 0.0 if m is None else m for c, m in medians.items()}
        trees, gains = fit_forest(apply_medians(train, medians), features, target, p["numTrees"], p["maxDepth"], p["minInstancesPerNode"], seed)
        return FittedModel(family, target, features, medians, n, seed, trees=trees, gains=gains.tolist(), params=p)
    data = _train_frame(train, features, target, medians, partitions)
    model = RandomForestRegressor(seed=seed, **{"maxMemoryInMB": 512} | p).fit(data)
    data.unpersist()
    return FittedModel(family, target, features, medians, n, seed, spark_model=model, params=p)


def _preset(family: str, stage: str, params: dict | None) -> dict:
    return PRESETS[f"{family}_{stage}" if stage else family] | (params or {})


def _fit_boosted(train: DataFrame, features: tuple, targets: tuple, stage: str, seed: int, params: dict | None) -> dict[str, FittedModel]:
    """Boosted trees of all targets together, so that the columns are imputed and binned once."""
    p = _preset("boosted", stage, params)
    block_rows = p.pop("block_rows", BLOCK_ROWS)
    train = train.where(F.coalesce(*[F.col(t).cast("double") for t in targets]).isNotNull())
    medians = {c: 0.0 if m is None else m for c, m in _collect_medians(train, features).items()}
    prep = apply_medians(train.select(*features, *targets), medians)
    counts = train.agg(*[F.count(t).alias(t) for t in targets]).first()
    fitted = fit_boosted(prep, features, targets, Boosting(seed=seed, **p), block_rows)
    return {t: FittedModel("boosted", t, features, medians, counts[t], seed, trees=trees, gains=gains.tolist(), params=p)
            for t, (trees, gains) in fitted.items()}


def export_trees(fm: FittedModel) -> FittedModel:
    """Read an MLlib forest's nodes from the model's saved form into flat arrays."""
    path = scratch_path(train_session(fm), f"model-{fm.family}-{fm.target}")
    fm.spark_model.write().save(path)
    split = F.col("nodeData.split")
    nodes = train_session(fm).read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), "nodeData.id", F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        split["featureIndex"].alias("feature"), F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
    ).orderBy("tree", "id").toPandas()
    count, own = int(nodes["tree"].nunique()), np.arange(len(nodes))
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    first, leaf = np.repeat(roots, np.diff([*roots, len(nodes)])), nodes["left"].to_numpy() < 0
    child = lambda side: np.where(leaf, own, first + nodes[side].to_numpy())
    fm.trees = Trees(np.where(leaf, 0, nodes["feature"]).astype("int64"), np.where(leaf, np.inf, nodes["threshold"]),
                     child("left"), child("right"), np.where(leaf, nodes["value"], 0.0) / count, roots, fm.spark_model.getMaxDepth())
    return fm


def exported(models: dict[str, FittedModel]) -> dict[str, dict]:
    """Each model's parameters for evaluation outside Spark, with an MLlib forest's nodes read once."""
    for m in models.values():
        if m.spark_model is not None and m.trees is None:
            export_trees(m)
    return {t: m.export() for t, m in models.items()}


def train_session(fm: FittedModel):
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def predict_exported(params: dict, X: np.ndarray) -> np.ndarray:
    """Evaluate exported parameters on a matrix of raw feature rows (NaN = missing)."""
    feats = params["features"]
    X = np.array(X, dtype=float, copy=True)
    for j, c in enumerate(feats):
        m = params["medians"].get(c)
        if m is not None:
            X[np.isnan(X[:, j]), j] = m
    if params["trees"] is None:
        means = np.array([params["means"][c] for c in feats])
        scales = np.array([params["scales"][c] for c in feats])
        return params["intercept"] + ((X - means) / scales) @ np.array(params["coef"])
    return params["trees"].predict(X)


NODE_COLUMNS = ("feature", "threshold", "left", "right", "value")


def save_model(fm: FittedModel, path: str) -> str:
    """Save a fitted model: the MLlib model, tree nodes or coefficients, plus a JSON manifest."""
    spark = train_session(fm)
    params = fm.export() | {"trees": None, "gains": fm.gains}
    if fm.spark_model is not None:
        fm.spark_model.write().save(f"{path}/model")
    elif fm.trees is not None:
        nodes = [(i, *(getattr(fm.trees, c)[i].item() for c in NODE_COLUMNS)) for i in range(len(fm.trees.feature))]
        spark.createDataFrame(nodes, "node int, feature int, threshold double, left int, right int, value double") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{path}/model")
        params["shape"] = {"roots": fm.trees.roots.tolist(), "depth": fm.trees.depth, "base": fm.trees.base}
    spark.createDataFrame([(json.dumps(params), json.dumps(fm.manifest()))], "params string, manifest string") \
        .coalesce(1).write.mode("errorifexists").json(f"{path}/manifest")
    return path


def load_model(path: str, target: str | None = None) -> FittedModel:
    """Load a model written by :func:`save_model`."""
    from pyspark.ml.regression import RandomForestRegressionModel
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    row = spark.read.json(f"{path}/manifest").collect()[0]
    params, manifest = json.loads(row["params"]), json.loads(row["manifest"])
    fm = FittedModel(manifest["family"], manifest["target"], tuple(manifest["features"]), params["medians"],
                     manifest["train_rows"], manifest["seed"], params["means"], params["scales"],
                     params["intercept"], None if params["coef"] is None else np.array(params["coef"]),
                     gains=params.get("gains"), params=manifest["params"])
    if "shape" in params:
        nodes, shape = spark.read.parquet(f"{path}/model").orderBy("node").toPandas(), params["shape"]
        fm.trees = Trees(*(nodes[c].to_numpy() for c in NODE_COLUMNS), np.array(shape["roots"]), shape["depth"], shape["base"])
    elif fm.family == "forest":
        fm.spark_model = RandomForestRegressionModel.load(f"{path}/model")
    return fm


def fit_models(train: DataFrame, features, targets, family: str, stage: str = "", seed: int = SEED,
               params: dict | None = None) -> dict[str, FittedModel]:
    """Fit one model per target: boosted trees together, other families as concurrent Spark jobs."""
    if family == "boosted":
        return _fit_boosted(train, tuple(features), tuple(targets), stage, seed, params)
    return run_concurrently({t: (lambda t=t: fit_model(train, features, t, family, stage, seed, params))
                             for t in targets})
