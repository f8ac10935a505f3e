"""Forecasting queries and jobs: baselines, learned models, backtests, final forecast, explanations.

Model training sets are day-grain and small; fitted models are kept for the
life of the Spark application (keyed by data folder, family, stage, target
and cutoff), so the several reports about one model fit it once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.functions.labels import normalize_label
from shopcast.functions.rounding import round_half_even
from shopcast.operators import baselines as B
from shopcast.operators import evaluate as E
from shopcast.operators import explain as X
from shopcast.operators import features as FE
from shopcast.operators import models as MO
from shopcast.operators import restock as RE
from shopcast.operators import rollout as RO
from shopcast.operators import timeseries as TS
from shopcast.plans.business import _lines
from shopcast.plans.daily import daily_signals as _daily_signals
from shopcast.session import materialize, run_concurrently, scratch_path
from shopcast.sources.csv_text import csv_records
from shopcast.sources.sinks import forecast_export, report_sink, table_sink
from shopcast.sources.tables import read_table

CUTOFF = TS.DEFAULT_CUTOFF
HORIZON = TS.HORIZON_DAYS
_MEMO: dict = {}


def _table_state(spark: SparkSession, root: str) -> int:
    """A number that changes when a file under the table folder is added, removed or rewritten."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(found)))


def _memo(spark: SparkSession, key: tuple, build):
    """What ``build`` returns, kept for the life of the application as long as the tables in ``key[1]`` stay as they are."""
    full = (spark.sparkContext.applicationId, _table_state(spark, key[1]), *key)
    if full not in _MEMO:
        _MEMO[full] = build()
    return _MEMO[full]


# ---------------------------------------------------------------- series

def _history(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled daily history: date, revenue, cogs (null on days without lines).

    Its day totals are a written table, kept for the life of the application.
    """
    return _memo(spark, ("history", root),
                 lambda: TS.daily_history(_lines(spark, root)).select("date", "revenue", "cogs"))


def _observed(spark: SparkSession, root: str) -> DataFrame:
    """Days with lines (a written table, kept for the life of the application)."""
    return _memo(spark, ("observed", root), lambda: TS.observed_days(_lines(spark, root)))


def _long(spark: SparkSession, root: str) -> DataFrame:
    return B.to_long(_observed(spark, root))


def _last_date(spark: SparkSession, root: str) -> dt.date:
    return _memo(spark, ("last_date", root), lambda: _observed(spark, root).agg(F.max("date")).collect()[0][0])


def _holdout_cutoff(spark: SparkSession, root: str) -> dt.date:
    """First validation day when the last 365 days are held out."""
    return _last_date(spark, root) - dt.timedelta(days=364)


def _horizon(spark: SparkSession, root: str, days: int = HORIZON) -> DataFrame:
    return TS.horizon_dates(_observed(spark, root), days)


# ---------------------------------------------------------------- baselines and their scores

def level_baselines(spark: SparkSession, root: str) -> DataFrame:
    return B.level_baselines(_long(spark, root)).select("target", "date", "model", "forecast")


def seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    return B.seasonal_naive(_long(spark, root)).select("target", "date", "model", "forecast")


def trend_season_regression(spark: SparkSession, root: str) -> DataFrame:
    return B.trend_season_regression(_long(spark, root)).select("target", "date", "forecast")


def baseline_predictions(spark: SparkSession, root: str, with_trend: bool = True) -> DataFrame:
    return B.all_baselines(_long(spark, root), (), with_trend)


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.forecast_metrics(baseline_predictions(spark, root, False))


def residual_summary(spark: SparkSession, root: str) -> DataFrame:
    return E.residual_summary(baseline_predictions(spark, root, False))


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    return E.residual_histogram(baseline_predictions(spark, root, False))


def baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    return E.forecast_metrics(baseline_predictions(spark, root)).select("target", "model", "mae", "rmse", "r2")


def baseline_forecast_evaluation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Score six simple forecasts on the last 365 days; write the scores and the validation predictions."""
    out = output or scratch_path(spark, "baselines")
    preds = baseline_predictions(spark, root)
    table_sink(preds, f"{out}/validation_predictions", partition_by=("model",))
    written = spark.read.parquet(f"{out}/validation_predictions")
    scores = E.forecast_metrics(written).select("target", "model", "mae", "rmse", "r2")
    report_sink(scores, f"{out}/score_table")
    return spark.read.option("header", True).schema("target string, model string, mae double, rmse double, r2 double") \
        .csv(f"{out}/score_table")


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return E.leaderboard(baseline_scores(spark, root)).select("target", "model", "mae", "rmse", "rank", "carried")


def predictions_long(spark: SparkSession, root: str) -> DataFrame:
    return E.with_residuals(baseline_predictions(spark, root)).select(
        "target", "date", "model", "actual", "forecast", "residual", "abs_error")


def blend_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Score snaive_7 (a), mean_30 (b), their 70/30 blend and the submission rule, all rounded to cents."""
    p = baseline_predictions(spark, root, False)
    a = p.where(F.col("model") == "snaive_7").select("target", "date", "actual", F.col("forecast").alias("_a"))
    b = p.where(F.col("model") == "mean_30").select("target", "date", F.col("forecast").alias("_b"))
    j = a.join(b, ["target", "date"], "inner")
    mix = F.col("_a") * 0.7 + F.col("_b") * 0.3
    sources = {"a": F.col("_a"), "b": F.col("_b"), "blend_70_30": mix,
               "rule": F.when(F.col("target") == "revenue", mix).otherwise(F.col("_a"))}
    rows = j.select("target", "actual", *[round_half_even(c).alias(n) for n, c in sources.items()])
    long = rows.unpivot(["target", "actual"], list(sources), "source", "forecast")
    return E.forecast_metrics(long, ("target", "source")).select("target", "source", "mae", "rmse", "r2")


def category_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Level and seasonal-naive revenue baselines per product category, scored on its last 365 days."""
    lines = _lines(spark, root).where(F.col("category").isNotNull())
    days = materialize(lines.groupBy("category", F.col("order_date").alias("date")).agg(
        F.sum("gross").cast("double").alias("revenue")), "category-days")
    long = B.to_long(days, ("category",), ("revenue",))
    preds = B.level_baselines(long, ("category",)).unionByName(B.seasonal_naive(long, ("category",)))
    return E.forecast_metrics(preds, ("category", "model")).select("category", "model", "mae", "rmse", "r2")


def _mean_30_forecast(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Horizon template (position, date) and the constant 30-day-mean forecast over it."""
    obs = _observed(spark, root)
    w = Window.orderBy(F.col("date").desc())
    last30 = obs.withColumn("_rn", F.row_number().over(w)).where("_rn <= 30").agg(
        F.avg("revenue").alias("_r"), F.avg("cogs").alias("_c"))
    template = _horizon(spark, root)
    m = last30.collect()[0]
    fc = template.select("position", F.col("date").alias("Date"), F.lit(m["_r"]).alias("Revenue"),
                         F.lit(m["_c"]).alias("COGS"))
    return template, fc


def forecast_checks(spark: SparkSession, root: str) -> DataFrame:
    """Validate the 30-day-mean forecast against the horizon template."""
    template, fc = _mean_30_forecast(spark, root)
    return E.forecast_checks(fc, template)


def _seasonal_naive_horizon(spark: SparkSession, root: str, template: DataFrame) -> DataFrame:
    """Repeat the value 7 days earlier from history only, else the last history value."""
    obs = _observed(spark, root)
    last = obs.withColumn("_rn", F.row_number().over(Window.orderBy(F.col("date").desc()))).where("_rn = 1")
    lr = last.collect()[0]
    hist = obs.select(F.col("date").alias("_d"), F.col("revenue").alias("_r"), F.col("cogs").alias("_c"))
    j = template.withColumn("_d", F.date_sub("date", 7)).join(hist, "_d", "left")
    return j.select("date", F.coalesce("_r", F.lit(lr["revenue"])).alias("revenue"),
                    F.coalesce("_c", F.lit(lr["cogs"])).alias("cogs"))


def _read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """A written forecast with the columns of its own header and its row order as ``position`` (one file of a bounded horizon)."""
    kinds = {"Date": "date", "Revenue": "double", "COGS": "double"}
    df = spark.read.option("header", True).csv(path)
    df = df.select(*[F.col(f"`{c}`").try_cast(kinds.get(c, "string")).alias(c) for c in df.columns])
    return df.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "position", F.row_number().over(Window.orderBy("_mid"))).drop("_mid")


def _checked_export(forecast: DataFrame, template: DataFrame, path: str) -> DataFrame:
    """Write a forecast only if it passes every check against the horizon; else raise."""
    shaped = template.join(forecast, "date", "left").select(
        "position", F.col("date").alias("Date"), F.col("revenue").alias("Revenue"), F.col("cogs").alias("COGS"))
    E.require_valid(E.forecast_checks(shaped, template))
    return forecast_export(forecast, template, path)


def blend_and_validate_submission(spark: SparkSession, root: str, output: str | None = None,
                                  sources: tuple[str, str] | None = None) -> DataFrame:
    """Blend two horizon forecasts (revenue 70/30, cost from the first), write two copies, validate each.

    ``sources`` are the folders or files of two forecasts as CSV (Date, Revenue,
    COGS).  Without them both are computed from the history: a 7-day seasonal
    naive forecast and the constant mean of the last 30 days.  A blend that
    fails a check raises before anything is written.
    """
    out = output or scratch_path(spark, "submission")
    template, b = _mean_30_forecast(spark, root)
    if sources:
        given = [_read_forecast_csv(spark, p) for p in sources]
        for g in given:
            E.require_valid(E.forecast_checks(g, template))
        a, b = (g.drop("position").withColumnsRenamed({"Date": "date", "Revenue": "revenue", "COGS": "cogs"}) for g in given)
    else:
        a = _seasonal_naive_horizon(spark, root, template)
        b = b.select(F.col("Date").alias("date"), F.col("Revenue").alias("revenue"), F.col("COGS").alias("cogs"))
    E.check_dates_match(a, b)
    blended = E.blend(a, b)
    reports = []
    for copy in ("submission", "submission_copy"):
        _checked_export(blended, template, f"{out}/{copy}")
    for copy in ("submission", "submission_copy"):
        written = _read_forecast_csv(spark, f"{out}/{copy}")
        reports.append(E.forecast_checks(written, template).withColumn("file", F.lit(copy)))
    report_sink(reports[0].unionByName(reports[1]), f"{out}/validation_report")
    return forecast_export(blended, template)


def forecast_round_release(spark: SparkSession, root: str, output: str | None = None,
                           start: str = "2023-01-01", days: int = HORIZON) -> DataFrame:
    """Release the blend of every round whose two delivered files (``forecast_rounds``) are both valid.

    Writes the checks of every file, the released forecasts by round, and the
    checks of what was written; a written forecast that fails them raises.
    """
    out = output or scratch_path(spark, "release")
    rounds = spark.read.parquet(f"{root}/forecast_rounds.parquet").select("round_id", "first_csv", "second_csv")
    files = rounds.unpivot("round_id", ["first_csv", "second_csv"], "file", "content")
    records = materialize(csv_records(files, "content"), "forecast-records")
    checks = materialize(E.delivered_file_checks(records, start, days), "forecast-file-checks")
    table_sink(checks, f"{out}/file_checks")
    accepted = checks.groupBy("round_id").agg(F.min("valid").alias("valid")).where("valid").select("round_id")
    value = lambda i: F.get("fields", F.lit(i)).try_cast("double")
    rows = records.where("record_no > 0").join(accepted, "round_id", "left_semi").select(
        "round_id", "file", F.get("fields", F.lit(0)).try_cast("date").alias("date"), value(1).alias("revenue"), value(2).alias("cogs"))
    first, second = (rows.where(F.col("file") == f).drop("file") for f in ("first_csv", "second_csv"))
    blended = E.blend(first, second, keys=("round_id", "date"))
    table_sink(blended.withColumnsRenamed({"date": "Date", "revenue": "Revenue", "cogs": "COGS"}), f"{out}/forecasts")
    released = spark.read.parquet(f"{out}/forecasts")
    last = F.date_add(F.lit(start).cast("date"), days - 1)
    written = accepted.join(released, "round_id", "left").groupBy("round_id").agg(
        ((F.count("Date") == days) & (F.countDistinct("Date") == days) & (F.min("Date") == F.lit(start).cast("date")) & (F.max("Date") == last)).alias("dates_match"),
        ((F.count_if(F.col("Revenue") >= 0) == days) & (F.count_if(F.col("COGS") >= 0) == days)).alias("values_valid"))
    table_sink(written, f"{out}/written_checks")
    if spark.read.parquet(f"{out}/written_checks").where("not (dates_match and values_valid)").limit(1).count():
        raise ValueError(f"a written forecast fails its checks, see {out}/written_checks")
    return released


# ---------------------------------------------------------------- feature frames and learned models

def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """The 49 advance-knowable features for every history day and the 548 horizon days."""
    h = _history(spark, root)
    return FE.forecast_features(h, read_table(spark, root, "promotions"), TS.horizon_dates(h, HORIZON))


def _advance_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows with the 49 features, checkpointed once per application."""
    def build():
        f = FE.forecast_features(_history(spark, root), read_table(spark, root, "promotions"))
        return materialize(f, "advance_features")
    return _memo(spark, ("advance_rows", root), build)


def _split_rows(spark: SparkSession, root: str, cutoff) -> DataFrame:
    return TS.cutoff_flag(TS.usable_rows(_advance_rows(spark, root)), cutoff)


def _fit_all(spark: SparkSession, root: str, family: str, features, cutoff=None, stage: str = "",
             rows: str = "train") -> dict:
    """Models for both targets (fitted concurrently), kept for the life of the application."""
    def build():
        df = _split_rows(spark, root, cutoff or CUTOFF)
        train = df.where(F.col("split") == "train") if rows == "train" else df
        return MO.fit_models(train, features, TS.TARGETS, family, stage)
    key = ("fit", root, family, stage, tuple(features), str(cutoff or CUTOFF), rows)
    return _memo(spark, key, build)


def _fit(spark: SparkSession, root: str, family: str, target: str, features, cutoff=None, stage: str = "",
         rows: str = "train") -> MO.FittedModel:
    return _fit_all(spark, root, family, features, cutoff, stage, rows)[target]


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    train = _split_rows(spark, root, CUTOFF).where(F.col("split") == "train")
    return MO.median_impute(train, FE.LINEAR_FEATURES)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    train = _split_rows(spark, root, CUTOFF).where(F.col("split") == "train")
    meds = {r["feature"]: r["median"] for r in MO.median_impute(train, FE.LINEAR_FEATURES).collect()}
    return MO.standardize(MO.apply_medians(train, meds), FE.LINEAR_FEATURES)


def _validation_forecast(spark: SparkSession, root: str, family: str, features, cutoff=None) -> DataFrame:
    valid = _split_rows(spark, root, cutoff or CUTOFF).where(F.col("split") == "validation")
    parts = []
    for target in TS.TARGETS:
        m = _fit(spark, root, family, target, features, cutoff)
        parts.append(m.predict(valid.where(F.col(target).isNotNull())).select(
            F.lit(target).alias("target"), "date", F.col(target).alias("actual"), "forecast"))
    return parts[0].unionByName(parts[1])


def linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _validation_forecast(spark, root, "linear", FE.LINEAR_FEATURES)


def ridge_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _validation_forecast(spark, root, "ridge", FE.LINEAR_FEATURES)


def forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _validation_forecast(spark, root, "forest", FE.ADVANCE_FEATURES)


def boosted_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _validation_forecast(spark, root, "boosted", FE.ADVANCE_FEATURES)


def one_step_validation(spark: SparkSession, root: str, family: str = "boosted", cutoff=None) -> DataFrame:
    preds = _validation_forecast(spark, root, family, FE.ADVANCE_FEATURES, cutoff)
    return E.forecast_metrics(preds, ("target",)).select("target", "n", "mae", "rmse", "r2")


def _recursive_validation(spark: SparkSession, root: str, family: str, cutoff) -> DataFrame:
    """Roll the train-only models forward from ``cutoff`` over the rest of the history."""
    models = {t: _fit(spark, root, family, t, FE.ADVANCE_FEATURES, cutoff) for t in TS.TARGETS}
    rows = _advance_rows(spark, root)
    hist = rows.where(F.col("date") < F.lit(cutoff)).select("date", "revenue", "cogs")
    fut = rows.where(F.col("date") >= F.lit(cutoff)).select("date", *RO.EXOGENOUS)
    return RO.recursive_forecast(hist, fut, models)


def recursive_backtest(spark: SparkSession, root: str, family: str = "boosted", cutoff=None) -> DataFrame:
    """Score the recursive roll-out from the cutoff next to one-step validation, on the same days."""
    cutoff = cutoff or CUTOFF
    one = _validation_forecast(spark, root, family, FE.ADVANCE_FEATURES, cutoff)
    rec = _recursive_validation(spark, root, family, cutoff).unpivot(["date"], ["revenue", "cogs"], "target", "_rec")
    both = one.join(rec, ["target", "date"], "inner")
    long = both.select("target", "date", "actual", F.lit("one_step").alias("mode"), "forecast").unionByName(
        both.select("target", "date", "actual", F.lit("recursive").alias("mode"), F.col("_rec").alias("forecast")))
    return E.forecast_metrics(long, ("target", "mode")).select("target", "mode", "n", "mae", "rmse", "r2")


def feature_model_comparison(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Linear, ridge, forest and boosted models on the wide past-only features, one step ahead, with baselines.

    Features: calendar, target lags, rolling and exponential means, lag-1 and
    7-day means of the 43 daily signals, and same-day promotion counts.
    Writes the leaderboard and the best non-baseline family.
    """
    out = output or scratch_path(spark, "comparison")
    cutoff = _holdout_cutoff(spark, root)
    sig = _daily_signals(spark, root)
    wide = FE.wide_features(_history(spark, root), sig, read_table(spark, root, "promotions"))
    names = FE.wide_feature_names(sig)
    rows = TS.cutoff_flag(TS.usable_rows(materialize(wide)), cutoff)
    train, valid = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation")
    parts = []
    families = ("linear", "ridge", "forest", "boosted")
    # The families are fitted side by side as concurrent Spark jobs; the first failure is raised.
    fitted = run_concurrently({f: (lambda f=f: MO.fit_models(train, names, TS.TARGETS, f)) for f in families})
    for family in families:
        for target in TS.TARGETS:
            m = fitted[family][target]
            parts.append(m.predict(valid.where(F.col(target).isNotNull())).select(
                F.lit(target).alias("target"), F.lit(family).alias("model"), "date",
                F.col(target).alias("actual"), "forecast"))
    learned = parts[0]
    for p in parts[1:]:
        learned = learned.unionByName(p)
    scores = E.forecast_metrics(learned).select("target", "model", "mae", "rmse", "r2").unionByName(
        baseline_scores(spark, root))
    board = E.leaderboard(scores).select("target", "model", "mae", "rmse", "r2", "rank")
    report_sink(board, f"{out}/leaderboard")
    best = (board.where(~F.col("model").isin("last", "mean_7", "mean_30", "snaive_7", "snaive_30", "trend_season"))
            .where(F.col("target") == "revenue").orderBy("rank").limit(1))
    report_sink(best.select(F.col("model").alias("family")), f"{out}/best_family")
    return spark.read.option("header", True).schema(
        "target string, model string, mae double, rmse double, r2 double, rank int").csv(f"{out}/leaderboard")


def _final_models(spark: SparkSession, root: str, family: str = "boosted") -> dict:
    """Models refitted on all usable history rows with the final presets."""
    return _fit_all(spark, root, family, FE.ADVANCE_FEATURES, CUTOFF, "final", rows="all")


def _final_forecast(spark: SparkSession, root: str, family: str = "boosted") -> DataFrame:
    models = _final_models(spark, root, family)
    h = _history(spark, root)
    feats = FE.forecast_features(h, read_table(spark, root, "promotions"), TS.horizon_dates(h, HORIZON))
    fut = feats.where("is_future").select("date", *RO.EXOGENOUS)
    raw = RO.recursive_forecast(h, fut, models)
    return raw.select("date", round_half_even("revenue").alias("revenue"), round_half_even("cogs").alias("cogs"))


def final_forecast_job(spark: SparkSession, root: str, output: str | None = None,
                       family: str = "boosted", comparison: str | None = None) -> DataFrame:
    """Validate, backtest, refit on all usable history, save the models and forecast 548 days recursively.

    Writes: one-step and recursive scores on the last 365 days, each final
    model with its manifest, the forecast (ISO dates, horizon order) and its
    validation report.  Returns the forecast: Date, Revenue, COGS.  With
    ``comparison``, an output folder of :func:`feature_model_comparison`, the
    family that won there is used.
    """
    family = best_family(spark, comparison) if comparison else family
    out = output or scratch_path(spark, "final_forecast")
    cutoff = _holdout_cutoff(spark, root)
    report_sink(one_step_validation(spark, root, family, cutoff), f"{out}/one_step_scores")
    report_sink(recursive_backtest(spark, root, family, cutoff), f"{out}/recursive_backtest_scores")
    for t, m in _final_models(spark, root, family).items():
        MO.save_model(m, f"{out}/models/{t}")
    template = _horizon(spark, root)
    fc = materialize(_final_forecast(spark, root, family), "final-forecast")
    _checked_export(fc, template, f"{out}/submission")
    written = _read_forecast_csv(spark, f"{out}/submission")
    report_sink(E.forecast_checks(written, template), f"{out}/submission_checks")
    return forecast_export(fc, template)


def forecast_selection_job(spark: SparkSession, root: str, output: str | None = None,
                           families=("linear", "ridge", "forest", "boosted")) -> DataFrame:
    """Choose the model family that forecasts the last 365 days best unaided, then forecast the horizon with it.

    Every family is fitted on the days before and rolled forward over the
    validation days on its own predictions.  The best simple forecast of each
    target is ranked with them as ``baseline``.  Writes the ranking and, if it
    passes every check, the winner's forecast, refitted on all usable history.
    """
    out = output or scratch_path(spark, "selection")
    cutoff = _holdout_cutoff(spark, root)
    actual = _long(spark, root).select("target", "date", F.col("value").alias("actual"))
    columns = ("target", "model", "n", "mae", "rmse", "r2")
    simple = E.leaderboard(E.forecast_metrics(baseline_predictions(spark, root))).where("carried")
    scores = simple.withColumn("model", F.lit("baseline")).select(*columns)
    _advance_rows(spark, root)  # written once, before the families are fitted side by side
    run_concurrently({f: (lambda f=f: _fit_all(spark, root, f, FE.ADVANCE_FEATURES, cutoff)) for f in families})
    for family in families:
        rolled = _recursive_validation(spark, root, family, cutoff).unpivot(["date"], list(TS.TARGETS), "target", "forecast")
        scores = scores.unionByName(E.forecast_metrics(
            rolled.join(actual, ["target", "date"]).withColumn("model", F.lit(family))).select(*columns))
    ranked = materialize(E.leaderboard(scores), "family-ranking")
    winner = ranked.where((F.col("target") == "revenue") & (F.col("model") != "baseline")).orderBy("rank").first()["model"]
    table_sink(ranked.select(*columns, "rank", (F.col("model") == winner).alias("carried")), f"{out}/ranking")
    forecast = materialize(_final_forecast(spark, root, winner), "selected-forecast")
    _checked_export(forecast, _horizon(spark, root), f"{out}/forecast")
    return spark.read.parquet(f"{out}/ranking")


# ---------------------------------------------------------------- explanation and model store

def feature_importance(spark: SparkSession, root: str, family: str = "boosted") -> DataFrame:
    return X.feature_importance(_final_models(spark, root, family))


def _final_train_rows(spark: SparkSession, root: str) -> DataFrame:
    return TS.usable_rows(_advance_rows(spark, root))


def permutation_importance(spark: SparkSession, root: str, family: str = "boosted") -> DataFrame:
    """RMSE rise per shuffled feature of the final models on their training rows (5 seeded repeats)."""
    def build():
        models = _final_models(spark, root, family)
        rows = _final_train_rows(spark, root)
        parts = [X.permutation_importance(m, rows.where(F.col(t).isNotNull())) for t, m in models.items()]
        return materialize(parts[0].unionByName(parts[1]), "permutation_importance")
    return _memo(spark, ("perm", root, family), build)


def partial_dependence(spark: SparkSession, root: str, family: str = "boosted", top: int = 3) -> DataFrame:
    models = _final_models(spark, root, family)
    rows = _final_train_rows(spark, root)
    perm = permutation_importance(spark, root, family).collect()
    parts = []
    for t, m in models.items():
        ranked = sorted([r for r in perm if r["target"] == t],
                        key=lambda r: (-(r["permutation_importance_mean"] or 0.0), r["feature"]))
        parts.append(X.partial_dependence(m, rows.where(F.col(t).isNotNull()), [r["feature"] for r in ranked[:top]]))
    return parts[0].unionByName(parts[1])


def forecast_explanation_job(spark: SparkSession, root: str, output: str | None = None,
                             family: str = "boosted") -> DataFrame:
    """Write built-in importances, permutation importances and partial dependence of the final models."""
    out = output or scratch_path(spark, "explanation")
    tables = {"feature_importance": feature_importance(spark, root, family),
              "permutation_importance": permutation_importance(spark, root, family),
              "partial_dependence": partial_dependence(spark, root, family)}
    parts = []
    for name, df in tables.items():
        report_sink(df, f"{out}/{name}")
        back = spark.read.option("header", True).csv(f"{out}/{name}")
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"),
                                                                       F.lit(f"{out}/{name}").alias("path"), "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def model_store_roundtrip(spark: SparkSession, root: str, output: str | None = None,
                          family: str = "boosted") -> DataFrame:
    """Save each final model with its manifest, reload it and compare predictions on the training rows."""
    out = output or scratch_path(spark, "model_store")
    rows = _final_train_rows(spark, root)
    parts = []
    for t, m in _final_models(spark, root, family).items():
        path = MO.save_model(m, f"{out}/{t}")
        back = MO.load_model(path)
        r = rows.where(F.col(t).isNotNull()).select("date", *m.features)
        a = m.predict(r).select("date", F.col("forecast").alias("_a"))
        b = back.predict(r).select("date", F.col("forecast").alias("_b"))
        man = back.manifest()
        parts.append(a.join(b, "date").agg(
            F.count(F.lit(1)).alias("rows_compared"), F.max(F.abs(F.col("_a") - F.col("_b"))).alias("max_abs_difference"))
            .select(F.lit(t).alias("target"), F.lit(man["family"]).alias("family"), F.lit(man["seed"]).alias("seed"),
                    F.lit(man["feature_count"]).alias("feature_count"), F.lit(man["train_rows"]).alias("train_rows"),
                    F.lit(path).alias("path"), "rows_compared", "max_abs_difference",
                    (F.col("max_abs_difference") == 0).alias("same_predictions")))
    return parts[0].unionByName(parts[1])


def many_series_forecast(spark: SparkSession, root: str, horizon: int = 28, family: str = "ridge") -> DataFrame:
    """Forecast revenue and cost per category for ``horizon`` days, one model per target across categories.

    Each category's series is gap-filled up to the overall last order date;
    features are computed per category (window partitions by category), so a
    category's forecast depends on other categories only through the shared
    model.  The roll-out is one grouped-map task per category.
    """
    keys = ("category",)
    hist = _category_history(spark, root)
    promotions = read_table(spark, root, "promotions")
    future_dates = hist.groupBy(*keys).agg(F.max("date").alias("_l")).select(
        *keys, F.explode(F.sequence(F.date_add("_l", 1), F.date_add("_l", horizon))).alias("date"))
    feats = materialize(FE.forecast_features(hist, promotions, future_dates, keys))
    train = TS.usable_rows(feats.where(~F.col("is_future")))
    models = MO.fit_models(train, FE.ADVANCE_FEATURES, TS.TARGETS, family)
    fut = feats.where("is_future").select(*keys, "date", *RO.EXOGENOUS)
    raw = RO.recursive_forecast(hist.select(*keys, "date", "revenue", "cogs"), fut, models, keys)
    return raw.select(*keys, "date", round_half_even("revenue").alias("revenue"),
                      round_half_even("cogs").alias("cogs"))


def _category_history(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled daily revenue and cost per category, up to the overall last order date."""
    keys = ("category",)
    lines = _lines(spark, root).where(F.col("category").isNotNull())
    daily = materialize(TS.daily_totals(lines, keys), "category-daily")
    last = daily.agg(F.max("date")).collect()[0][0]
    return TS.calendar_spine(daily, keys, end=last).join(daily, [*keys, "date"], "left")


def _backtest_predictions(spark: SparkSession, root: str, history: DataFrame, keys, days: int, family: str) -> DataFrame:
    """Predictions of one model per target, trained across all series, for each series' last ``days`` days.

    ``mode`` is 'one_step' (observed lags) or 'recursive' (predictions fed back
    as lags from the hold-out's first day, one grouped-map task per series).
    """
    feats = materialize(TS.holdout_flag(
        FE.forecast_features(history, read_table(spark, root, "promotions"), None, keys), days, keys))
    models = MO.fit_models(TS.usable_rows(feats.where(F.col("split") == "train")), FE.ADVANCE_FEATURES,
                           TS.TARGETS, family)
    valid = feats.where(F.col("split") == "validation")
    one = [models[t].predict(valid.where(F.col(t).isNotNull())).select(
        *keys, F.lit(t).alias("target"), "date", F.lit("one_step").alias("mode"),
        F.col(t).alias("actual"), "forecast") for t in TS.TARGETS]
    rec = RO.recursive_forecast(feats.where(F.col("split") == "train").select(*keys, "date", "revenue", "cogs"),
                                valid.select(*keys, "date", *RO.EXOGENOUS), models, keys)
    actual = valid.select(*keys, "date", *TS.TARGETS).unpivot([*keys, "date"], list(TS.TARGETS), "target", "actual")
    rec_long = (rec.unpivot([*keys, "date"], list(TS.TARGETS), "target", "forecast")
                .join(actual, [*keys, "date", "target"], "inner")
                .select(*keys, "target", "date", F.lit("recursive").alias("mode"), "actual", "forecast"))
    return one[0].unionByName(one[1]).unionByName(rec_long)


def category_forecast_backtest(spark: SparkSession, root: str, days: int = 365, family: str = "ridge") -> DataFrame:
    """Backtest the many-series model on each category's last ``days`` days, scored per category.

    Rows: category, target, mode ('one_step' or 'recursive'), n, mae, rmse, r2.
    """
    preds = _backtest_predictions(spark, root, _category_history(spark, root), ("category",), days, family)
    return E.forecast_metrics(preds, ("category", "target", "mode")).select(
        "category", "target", "mode", "n", "mae", "rmse", "r2")


def region_forecast_backtest(spark: SparkSession, root: str, output: str | None = None, days: int = 365,
                             family: str = "ridge") -> DataFrame:
    """Backtest the many-series model per delivery region on its own last ``days`` days.

    Lines without a known delivery zip are left out.  Writes the validation
    predictions per region, target and mode, and scores what was written.
    """
    out = output or scratch_path(spark, "region-backtest")
    regions = read_table(spark, root, "geography").select("zip", normalize_label("region").alias("region")).where("region is not null")
    history = TS.daily_history(_lines(spark, root).join(regions, "zip"), ("region",))
    table_sink(_backtest_predictions(spark, root, history, ("region",), days, family), f"{out}/validation_predictions")
    written = spark.read.parquet(f"{out}/validation_predictions")
    return E.forecast_metrics(written, ("region", "target", "mode")).select(
        "region", "target", "mode", "n", "mae", "rmse", "r2")


def restock_forecast_job(spark: SparkSession, root: str, output: str | None = None, horizon: int = 28) -> DataFrame:
    """Forecast each product's demand for the next ``horizon`` days and rank products by what their stock will lack.

    The model is first scored on the last ``horizon`` days of history, fitted on
    what came before, then refitted.  Writes the score, the daily predictions
    per product and the ranking.
    """
    out = output or scratch_path(spark, "restock")
    orders = read_table(spark, root, "shop_orders").select("order_id", F.col("order_date").alias("date"))
    lines = read_table(spark, root, "order_items").select("order_id", "product_id", "quantity").join(orders, "order_id")
    daily = materialize(lines.where("product_id is not null and date is not null").groupBy("product_id", "date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")), "product-days")
    stock = materialize(RE.latest_stock(read_table(spark, root, "inventory")), "latest-stock")
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if last is None:
        return RE.restock_ranking(stock, daily)
    back = [last - dt.timedelta(horizon * k) for k in range(1, 14)]
    origins = [o for o in back if (o - first).days >= 27]  # four weeks of history at least
    if origins:
        held_out = RE.demand_rows(daily, origins[:1], first, horizon).join(daily, ["product_id", "date"], "left").fillna(0, ["units"])
        scored = held_out.select(F.col("units").alias("actual"), RE.fit_demand(daily, origins[1:], first, horizon).alias("forecast"))
        report_sink(E.forecast_metrics(scored, ()), f"{out}/score")
    ahead = RE.demand_rows(daily, [last], first, horizon)
    table_sink(ahead.select("product_id", "date", RE.fit_demand(daily, origins, first, horizon).alias("units")), f"{out}/daily_predictions")
    table_sink(RE.restock_ranking(stock, spark.read.parquet(f"{out}/daily_predictions")), f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking")


def feature_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every past-only feature of the wide one-step matrix with its group, type and null count."""
    sig = _daily_signals(spark, root)
    wide = FE.wide_features(_history(spark, root), sig, read_table(spark, root, "promotions"))
    return FE.feature_catalog(wide, [c for c in FE.wide_feature_names(sig) if c not in sig.columns])


def best_family(spark: SparkSession, comparison_output: str) -> str:
    """The family named by :func:`feature_model_comparison` in its output folder."""
    row = spark.read.option("header", True).csv(f"{comparison_output}/best_family").collect()
    return row[0]["family"] if row else "boosted"
