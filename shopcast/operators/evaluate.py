"""Scoring and checking forecasts: metrics, residuals, histograms, leaderboards, blends, output checks.

Prediction frames are long: one row per (group..., date) with ``actual`` and
``forecast``.  Every score is one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.rounding import round_half_even
from shopcast.operators.baselines import BASELINE_PREDICTIONS_CTE


def forecast_metrics(preds: DataFrame, by=("target", "model")) -> DataFrame:
    """n, MAE, RMSE and R^2 = 1 - SSE / SST (SST around the scored rows' mean actual)."""
    p = preds.where(F.col("actual").isNotNull() & F.col("forecast").isNotNull())
    err = F.col("actual") - F.col("forecast")
    df = p.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                            F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("_sse"),
                            (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"))
    return df.select(*by, "n", "mae", "rmse", (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"))


def residual_summary(preds: DataFrame, by=("target", "model")) -> DataFrame:
    """Mean, median, sample deviation and extremes of residuals, MAE and mean absolute percentage."""
    p = preds.where(F.col("actual").isNotNull() & F.col("forecast").isNotNull()).withColumn(
        "_r", F.col("actual") - F.col("forecast"))
    pct = F.when(F.col("actual") != 0, F.col("_r") / F.col("actual"))
    return p.groupBy(*by).agg(
        F.avg("_r").alias("mean_residual"), F.median("_r").alias("median_residual"),
        F.stddev_samp("_r").alias("std_residual"), F.min("_r").alias("min_residual"),
        F.max("_r").alias("max_residual"), F.avg(F.abs("_r")).alias("mae"),
        F.avg(F.abs(pct)).alias("mean_abs_pct"))


def residual_histogram(preds: DataFrame, bins: int = 40, by=("target", "model")) -> DataFrame:
    """Counts of residuals in ``bins`` equal-width bins from min to max (zeros included).

    Bin i covers [lo, hi); the last bin also holds the maximum.  When all
    residuals are equal the range is widened by 0.5 on each side.
    """
    p = preds.where(F.col("actual").isNotNull() & F.col("forecast").isNotNull()).withColumn(
        "_r", F.col("actual") - F.col("forecast"))
    rng = p.groupBy(*by).agg(F.min("_r").alias("_lo0"), F.max("_r").alias("_hi0"))
    rng = rng.withColumns({"_lo": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")),
                           "_hi": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0"))})
    rng = rng.withColumn("_step", (F.col("_hi") - F.col("_lo")) / bins)
    edge = lambda i: F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i.cast("double") * F.col("_step"))
    j = p.join(rng, list(by), "inner")
    raw = F.floor((F.col("_r") - F.col("_lo")) / F.col("_step")).cast("int")
    j = j.withColumn("_b", F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    j = j.withColumn("_b", F.when((F.col("_r") < edge(F.col("_b"))) & (F.col("_b") > 0), F.col("_b") - 1)
                     .otherwise(F.col("_b")))
    j = j.withColumn("_b", F.when((F.col("_r") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins - 1), F.col("_b") + 1)
                     .otherwise(F.col("_b")))
    counts = j.groupBy(*by, F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    grid = rng.select(*by, "_lo", "_hi", "_step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(*by, F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("lo"),
                      edge(F.col("bin") + 1).alias("hi"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("count"))


def with_residuals(preds: DataFrame) -> DataFrame:
    r = F.col("actual") - F.col("forecast")
    return preds.withColumns({"residual": r, "abs_error": F.abs(r)})


def leaderboard(scores: DataFrame, by=("target",)) -> DataFrame:
    """Rank models per target by RMSE, then MAE (nulls last), then name; ``carried`` marks rank 1."""
    w = Window.partitionBy(*by).orderBy(F.col("rmse").asc_nulls_last(), F.col("mae").asc_nulls_last(),
                                        F.col("model").asc())
    return scores.withColumn("rank", F.row_number().over(w)).withColumn("carried", F.col("rank") == 1)


def blend(a: DataFrame, b: DataFrame, weights=None, keys=("date",)) -> DataFrame:
    """Per-target weighted sum of two forecasts, rounded half to even at 2 places.

    ``a`` and ``b`` have keys, revenue and cogs.  Default weights: revenue
    0.7 / 0.3, cogs from the first source only.
    """
    weights = weights or {"revenue": (0.7, 0.3), "cogs": (1.0, 0.0)}
    j = a.alias("a").join(b.alias("b"), list(keys), "inner")
    cols = {t: round_half_even(F.col(f"a.{t}") * F.lit(wa) + F.col(f"b.{t}") * F.lit(wb))
            for t, (wa, wb) in weights.items()}
    return j.select(*[F.col(k) for k in keys], *[c.alias(t) for t, c in cols.items()])


def check_dates_match(a: DataFrame, b: DataFrame, key: str = "date") -> None:
    """Raise when the two forecasts do not cover exactly the same dates (each once)."""
    ca = a.groupBy(key).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(key).agg(F.count(F.lit(1)).alias("_nb"))
    bad = ca.join(cb, key, "full").where(
        F.col("_na").isNull() | F.col("_nb").isNull() | (F.col("_na") > 1) | (F.col("_nb") > 1)).limit(1).count()
    if bad:
        raise ValueError("forecast dates differ between the two sources")


def _fold(parts: list[DataFrame], names) -> DataFrame:
    """Stack one-row frames of (m, v) and fold them into one row with a column per metric."""
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).alias(n) for n in names])


def forecast_checks(forecast: DataFrame, template: DataFrame, expected_columns=("Date", "Revenue", "COGS")) -> DataFrame:
    """Validate a forecast against the horizon template.

    ``forecast`` has the submission columns plus ``position`` (its row order);
    ``template`` has ``position`` and ``date``.  One row: row count, exact
    columns, row count and date order versus the template, no nulls, no
    negatives (a null fails both) and the target means.
    """
    cols = [c for c in forecast.columns if c != "position"]
    columns_match = cols == list(expected_columns)
    date_col, rev_col, cogs_col = expected_columns
    vals = [c for c in cols if c != date_col]
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) if cols else F.lit(0)
    val_null = F.greatest(*[F.col(c).isNull().cast("int") for c in vals]) if vals else F.lit(0)
    val_neg = F.greatest(*[F.coalesce((F.col(c) < 0).cast("int"), F.lit(0)) for c in vals]) if vals else F.lit(0)
    d = F.col(date_col) if date_col in cols else F.lit(None).cast("date")
    j = template.select("position", F.col("date").alias("_t")).join(
        forecast.select("position", d.alias("_d")), "position", "full")
    parts = [
        forecast.agg(F.count(F.lit(1)).cast("double").alias("v")).select(F.lit("rows").alias("m"), "v"),
        template.agg(F.count(F.lit(1)).cast("double").alias("v")).select(F.lit("trows").alias("m"), "v"),
        j.agg(F.min(F.coalesce((F.col("_t") == F.col("_d")).cast("double"), F.lit(0.0))).alias("v"))
        .select(F.lit("order").alias("m"), "v"),
        forecast.agg(F.max(any_null).cast("double").alias("v")).select(F.lit("nulls").alias("m"), "v"),
        forecast.agg(F.max(F.greatest(val_null, val_neg)).cast("double").alias("v")).select(F.lit("bad").alias("m"), "v"),
        forecast.agg((F.avg(rev_col) if rev_col in cols else F.lit(None)).cast("double").alias("v"))
        .select(F.lit("rev").alias("m"), "v"),
        forecast.agg((F.avg(cogs_col) if cogs_col in cols else F.lit(None)).cast("double").alias("v"))
        .select(F.lit("cogs").alias("m"), "v"),
    ]
    row = _fold(parts, ("rows", "trows", "order", "nulls", "bad", "rev", "cogs"))
    return row.select(
        F.col("rows").cast("bigint").alias("rows"), F.lit(columns_match).alias("columns_match"),
        (F.col("rows") == F.col("trows")).alias("row_count_matches"),
        F.coalesce(F.col("order") == 1.0, F.lit(False)).alias("date_order_matches"),
        F.coalesce(F.col("nulls") == 0.0, F.lit(True)).alias("no_missing_values"),
        F.coalesce(F.col("bad") == 0.0, F.lit(True)).alias("non_negative_predictions"),
        F.col("rev").alias("revenue_mean"), F.col("cogs").alias("cogs_mean"))


def require_valid(checks: DataFrame) -> None:
    """Raise when a row of :func:`forecast_checks` fails a check."""
    names = [f.name for f in checks.schema.fields if f.dataType.typeName() == "boolean"]
    failed = sorted({n for r in checks.collect() for n in names if not r[n]})
    if failed:
        raise ValueError(f"the forecast fails: {', '.join(failed)}")


def delivered_file_checks(records: DataFrame, start: str, days: int, by=("round_id", "file")) -> DataFrame:
    """Per delivered forecast file: are its columns, dates and values as agreed?

    ``records`` are CSV records (header, record_no, fields; record 0 is the
    header).  The columns must be Date, Revenue and COGS in this order, the dates
    the ``days`` days from ``start`` in order, and each value a number of at
    least 0.
    """
    row = F.col("record_no") > 0
    value = lambda i: F.get("fields", F.lit(i)).try_cast("decimal(28,8)")
    due = F.date_add(F.lit(start).cast("date"), (F.col("record_no") - 1).cast("int"))
    every = lambda c: F.coalesce(F.min(F.when(row, F.coalesce(c, F.lit(False)))), F.lit(False))
    checks = records.groupBy(*by).agg(
        F.count_if(row).alias("rows"),
        F.first(F.col("header") == F.array(*map(F.lit, ("Date", "Revenue", "COGS")))).alias("columns_match"),
        every(F.get("fields", F.lit(0)) == F.date_format(due, "yyyy-MM-dd")).alias("_dates"),
        every((F.size("fields") == 3) & (value(1) >= 0) & (value(2) >= 0)).alias("values_valid"))
    dates = (F.col("rows") == days) & F.col("_dates")
    return checks.select(*by, "rows", "columns_match", dates.alias("dates_match"), "values_valid",
                         (F.col("columns_match") & dates & F.col("values_valid")).alias("valid"))


# ---------------------------------------------------------------- SQL statements over the baseline predictions

FORECAST_METRICS_SQL = f"""
WITH {BASELINE_PREDICTIONS_CTE}
SELECT target, model, count(*) AS n, avg(abs(actual - forecast)) AS mae,
       sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse,
       1 - sum((actual - forecast) * (actual - forecast)) / nullif(var_pop(actual) * count(*), 0) AS r2
FROM preds WHERE actual IS NOT NULL AND forecast IS NOT NULL GROUP BY 1, 2
"""

RESIDUAL_SUMMARY_SQL = f"""
WITH {BASELINE_PREDICTIONS_CTE},
r AS (SELECT target, model, actual, actual - forecast AS res FROM preds WHERE actual IS NOT NULL AND forecast IS NOT NULL)
SELECT target, model, avg(res) AS mean_residual, quantile_cont(res, 0.5) AS median_residual,
       stddev_samp(res) AS std_residual, min(res) AS min_residual, max(res) AS max_residual, avg(abs(res)) AS mae,
       avg(abs(CASE WHEN actual <> 0 THEN res / actual END)) AS mean_abs_pct
FROM r GROUP BY 1, 2
"""

RESIDUAL_HISTOGRAM_SQL = f"""
WITH {BASELINE_PREDICTIONS_CTE},
r AS (SELECT target, model, actual - forecast AS res FROM preds WHERE actual IS NOT NULL AND forecast IS NOT NULL),
g AS (SELECT target, model, CASE WHEN min(res) = max(res) THEN min(res) - 0.5 ELSE min(res) END AS lo,
             CASE WHEN min(res) = max(res) THEN max(res) + 0.5 ELSE max(res) END AS hi FROM r GROUP BY 1, 2),
b AS (SELECT r.target, r.model, least(39, greatest(0, CAST(floor((res - lo) / ((hi - lo) / 40)) AS INTEGER))) AS bin
      FROM r JOIN g USING (target, model)),
c AS (SELECT target, model, bin, count(*) AS n FROM b GROUP BY 1, 2, 3),
grid AS (SELECT target, model, lo, hi, CAST(unnest(range(0, 40)) AS INTEGER) AS bin FROM g)
SELECT grid.target, grid.model, grid.bin, lo + bin * ((hi - lo) / 40) AS lo,
       CASE WHEN bin + 1 >= 40 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 40) END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN c USING (target, model, bin)
"""

BLEND_COMPARISON_SQL = f"""
WITH {BASELINE_PREDICTIONS_CTE},
ab AS (SELECT a.target, a.date, a.actual, a.forecast AS fa, b.forecast AS fb
       FROM preds a JOIN preds b ON a.target = b.target AND a.date = b.date
       WHERE a.model = 'snaive_7' AND b.model = 'mean_30'),
s AS (SELECT target, actual, 'a' AS source, round_even(fa * 100, 0) / 100 AS f FROM ab
      UNION ALL SELECT target, actual, 'b', round_even(fb * 100, 0) / 100 FROM ab
      UNION ALL SELECT target, actual, 'blend_70_30', round_even((0.7 * fa + 0.3 * fb) * 100, 0) / 100 FROM ab
      UNION ALL SELECT target, actual, 'rule',
             CASE WHEN target = 'revenue' THEN round_even((0.7 * fa + 0.3 * fb) * 100, 0) / 100
                  ELSE round_even(fa * 100, 0) / 100 END FROM ab)
SELECT target, source, avg(abs(actual - f)) AS mae, sqrt(avg((actual - f) * (actual - f))) AS rmse,
       1 - sum((actual - f) * (actual - f)) / nullif(var_pop(actual) * count(*), 0) AS r2
FROM s WHERE actual IS NOT NULL AND f IS NOT NULL GROUP BY 1, 2
"""
