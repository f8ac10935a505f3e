"""Daily revenue / cost series and their past-only window features.

A series is a set of rows keyed by ``(*keys, date)``.  Facts are reduced to
daily grain first; every window then runs over days, whose number is bounded
by the calendar (a decade is about 3,800 rows per series) and does not grow
with the number of orders.  With ``keys=()`` there is one series and the
window has no partition key; with keys (category, region, ...) each series is
one window partition.  All frames count rows, so the calendar spine fills
missing days first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions import measures as M
from shopcast.functions.calendar import calendar_columns
from shopcast.session import materialize

TARGETS = ("revenue", "cogs")
LAGS = (1, 7, 14, 28, 30, 60, 90, 365)
ROLL_WINDOWS = (7, 14, 28, 30, 60, 90)
EWM_SPANS = (7, 30)
HORIZON_DAYS = 548


def _w(keys=()):
    return Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")


def daily_totals(lines: DataFrame, keys=()) -> DataFrame:
    """Per (keys, order_date): exact revenue (sum of gross) and cogs (sum of cost, null if all unknown)."""
    return (lines.groupBy(*keys, F.col("order_date").alias("date"))
            .agg(F.sum("gross").alias("_rev"), F.sum("cost").alias("_cogs"))
            .select(*keys, "date", M.as_double("_rev").alias("revenue"), M.as_double("_cogs").alias("cogs")))


def calendar_spine(days: DataFrame, keys=(), start=None, end=None) -> DataFrame:
    """One row per calendar day from each series' first to last date (or the given bounds)."""
    bounds = days.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    lo = F.col("_lo") if start is None else F.lit(start).cast("date")
    hi = F.col("_hi") if end is None else F.lit(end).cast("date")
    return bounds.select(*keys, F.explode(F.sequence(lo, hi)).alias("date"))


def daily_history(lines: DataFrame, keys=()) -> DataFrame:
    """Gap-filled daily series: days without lines keep null revenue and cogs.

    The day-grain totals are written once to the session's checkpoint folder:
    the calendar spine needs their date range and the gap filling joins them
    back, and without the written table each branch would repeat the lines
    join, the largest shuffle of the plan.
    """
    daily = materialize(daily_totals(lines, keys), "daily-totals")
    spine = calendar_spine(daily, keys)
    df = spine.join(daily, [*keys, "date"], "left")
    return df.withColumn("has_lines", F.col("revenue").isNotNull())


DAILY_HISTORY_SQL_CTE = """
d AS (SELECT o.order_date AS date, sum(i.quantity * i.unit_price) AS rev, sum(i.quantity * p.cogs) AS cg
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
      LEFT JOIN products p ON i.product_id = p.product_id GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
h AS (SELECT spine.date, CAST(d.rev AS DOUBLE) AS revenue, CAST(d.cg AS DOUBLE) AS cogs,
             d.rev IS NOT NULL AS has_lines
      FROM spine LEFT JOIN d ON spine.date = d.date)
"""

DAILY_HISTORY_BUILD_SQL = f"WITH {DAILY_HISTORY_SQL_CTE} SELECT date, revenue, cogs, has_lines FROM h"


def observed_days(lines: DataFrame, keys=()) -> DataFrame:
    """Days with lines only (no gap filling), as the baselines use them.

    Written once to the checkpoint folder: the baselines split, window and
    self-join these days, and each branch would otherwise repeat the lines join.
    """
    return materialize(daily_totals(lines, keys), "observed-days")


def missing_dates(days_with_lines: DataFrame) -> DataFrame:
    """Calendar days strictly inside the observed range that have no row."""
    spine = calendar_spine(days_with_lines)
    return spine.join(days_with_lines.select("date").distinct(), "date", "left_anti")


MISSING_DATES_SQL = """
WITH d AS (SELECT DISTINCT o.order_date AS date FROM shop_orders o
           WHERE o.order_id IN (SELECT order_id FROM order_items)),
spine AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT date FROM spine WHERE date NOT IN (SELECT date FROM d)
"""


def calendar_features(series: DataFrame, keys=()) -> DataFrame:
    """Weekday (Monday 0), day of month and year, ISO week, month, quarter, year, weekend flag, row index."""
    return series.withColumns(calendar_columns("date")).withColumn(
        "row_index", (F.row_number().over(_w(keys)) - 1).cast("bigint"))


CALENDAR_FEATURES_SQL = f"""
WITH {DAILY_HISTORY_SQL_CTE}
SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS INTEGER) AS year, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CAST(row_number() OVER (ORDER BY date) - 1 AS BIGINT) AS row_index
FROM h
"""


def lag_columns(targets=TARGETS, lags=LAGS, keys=()) -> dict:
    w = _w(keys)
    return {f"{t}_lag_{k}": F.lag(t, k).over(w) for t in targets for k in lags}


def target_lags(series: DataFrame, lags=LAGS, keys=(), targets=TARGETS) -> DataFrame:
    """``{target}_lag_k``: the value k rows (days) earlier."""
    return series.withColumns(lag_columns(targets, lags, keys))


TARGET_LAGS_SQL = f"""
WITH {DAILY_HISTORY_SQL_CTE}
SELECT date,
""" + ",\n".join(f"       lag({t}, {k}) OVER (ORDER BY date) AS {t}_lag_{k}" for t in TARGETS for k in LAGS) + "\nFROM h"


def _min_count(n: int) -> int:
    return max(2, n // 3)


def rolling_columns(windows=ROLL_WINDOWS, keys=()) -> dict:
    """Means and sample deviations over the n rows before today, null with too few values."""
    cols = {}
    for n in windows:
        w = _w(keys).rowsBetween(-n, -1)
        need = _min_count(n)
        enough_rev = F.count("revenue").over(w) >= need
        enough_cogs = F.count("cogs").over(w) >= need
        cols[f"revenue_roll_mean_{n}"] = F.when(enough_rev, F.avg("revenue").over(w))
        cols[f"revenue_roll_std_{n}"] = F.when(enough_rev, F.stddev_samp("revenue").over(w))
        cols[f"cogs_roll_mean_{n}"] = F.when(enough_cogs, F.avg("cogs").over(w))
    return cols


def rolling_stats(series: DataFrame, windows=ROLL_WINDOWS, keys=()) -> DataFrame:
    return series.withColumns(rolling_columns(windows, keys))


def _sql_roll(n: int) -> str:
    frame = f"OVER (ORDER BY date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    need = _min_count(n)
    return (f"       CASE WHEN count(revenue) {frame} >= {need} THEN avg(revenue) {frame} END AS revenue_roll_mean_{n},\n"
            f"       CASE WHEN count(revenue) {frame} >= {need} THEN stddev_samp(revenue) {frame} END AS revenue_roll_std_{n},\n"
            f"       CASE WHEN count(cogs) {frame} >= {need} THEN avg(cogs) {frame} END AS cogs_roll_mean_{n}")


ROLLING_STATS_SQL = f"WITH {DAILY_HISTORY_SQL_CTE} SELECT date,\n" + ",\n".join(
    _sql_roll(n) for n in ROLL_WINDOWS) + "\nFROM h"


def ewm_frame(series: DataFrame, spans=EWM_SPANS, keys=(), value: str = "revenue") -> DataFrame:
    """``{value}_ewm_{span}`` per (keys, date): exponential means of the earlier non-null values.

    alpha = 2 / (span + 1); the earliest observation weighs (1 - alpha)^age and
    later ones alpha (1 - alpha)^age, age counted in rows, so gaps decay the
    state and today is excluded.  The recurrence is sequential in time, so it
    runs as one grouped-map task per series over its days (bounded by the
    calendar) and is exact in O(days).
    """
    from pyspark.sql import types as T

    from shopcast.functions.recurrences import ewm_past

    key_fields = [f for f in series.schema.fields if f.name in keys]
    names = [f"{value}_ewm_{s}" for s in spans]
    schema = T.StructType([*key_fields, T.StructField("date", T.DateType()),
                           *[T.StructField(n, T.DoubleType()) for n in names]])

    def run(pdf):
        import numpy as np

        pdf = pdf.sort_values("date")
        x = pdf[value].to_numpy(dtype="float64", na_value=np.nan)
        out = pdf[[*keys, "date"]].copy()
        for span, name in zip(spans, names):
            out[name] = ewm_past(x, span)
        return out

    src = series.select(*keys, "date", value)
    grouped = src.groupBy(*keys) if keys else src.withColumn("_series", F.lit(0)).groupBy("_series")
    if not keys:
        return grouped.applyInPandas(lambda pdf: run(pdf.drop(columns=["_series"])), schema)
    return grouped.applyInPandas(run, schema)


def ewm(series: DataFrame, spans=EWM_SPANS, keys=()) -> DataFrame:
    """``revenue_ewm_{span}`` for each span, joined back onto the series."""
    return series.join(ewm_frame(series, spans, keys), [*keys, "date"], "left")


def past_feature_columns(keys=()) -> dict:
    """The 34 window features: 16 lags and 18 rolling statistics (exponential means: :func:`ewm`)."""
    cols = {}
    cols.update(lag_columns(TARGETS, LAGS, keys))
    cols.update(rolling_columns(ROLL_WINDOWS, keys))
    return cols


PAST_FEATURES = (
    *[f"{t}_lag_{k}" for t in TARGETS for k in LAGS],
    *[f"{name}_{n}" for n in ROLL_WINDOWS for name in ("revenue_roll_mean", "revenue_roll_std", "cogs_roll_mean")],
    *[f"revenue_ewm_{s}" for s in EWM_SPANS],
)
CALENDAR_FEATURES = ("weekday", "day_of_month", "day_of_year", "iso_week", "month", "quarter", "year",
                     "is_weekend", "row_index")


def past_features(series: DataFrame, keys=()) -> DataFrame:
    """Calendar features plus the 36 past-only target features (34 window columns in one projection)."""
    return ewm(calendar_features(series, keys).withColumns(past_feature_columns(keys)), EWM_SPANS, keys)


def daily_totals_exact(lines: DataFrame, keys=()) -> DataFrame:
    """Like :func:`daily_totals` but keeps the exact decimal sums (for totals of totals)."""
    return (lines.groupBy(*keys, F.col("order_date").alias("date"))
            .agg(F.sum("gross").alias("revenue"), F.sum("cost").alias("cogs")))


def _split_summary(df: DataFrame, split_col: F.Column) -> DataFrame:
    return (df.withColumn("split", split_col).groupBy("split")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("rows")))


def holdout_flag(df: DataFrame, days: int = 365, keys=()) -> DataFrame:
    """Mark ``split``: 'validation' for dates after the (per-series) last date minus ``days``."""
    last = F.max("date").over(Window.partitionBy(*keys)) if keys else F.max("date").over(Window.partitionBy())
    return df.withColumn("split", F.when(F.col("date") <= F.date_sub(last, days), "train").otherwise("validation"))


def holdout_split(days_with_lines: DataFrame, days: int = 365) -> DataFrame:
    """Train is date <= last date - ``days``; validation is the rest; bounds and row counts per split."""
    df = holdout_flag(days_with_lines, days)
    return (df.groupBy("split").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                                    F.count(F.lit(1)).alias("rows")))


HOLDOUT_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT o.order_date AS date FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id),
m AS (SELECT max(date) AS mx FROM d)
SELECT CASE WHEN date <= mx - INTERVAL 365 DAY THEN 'train' ELSE 'validation' END AS split,
       min(date) AS start_date, max(date) AS end_date, count(*) AS rows
FROM d, m GROUP BY 1
"""

DEFAULT_CUTOFF = dt.date(2022, 1, 1)


def usable_rows(features: DataFrame) -> DataFrame:
    """Rows with a target, a 365-day lag and a 90-day mean."""
    return features.dropna(subset=["revenue", "revenue_lag_365", "revenue_roll_mean_90"])


def cutoff_flag(df: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return df.withColumn("split", F.when(F.col("date") < F.lit(cutoff), "train").otherwise("validation"))


def cutoff_split(features: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Bounds and row counts of the usable rows before and after ``cutoff``."""
    df = cutoff_flag(usable_rows(features), cutoff)
    return (df.groupBy("split").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                                    F.count(F.lit(1)).alias("rows")))


CUTOFF_SPLIT_SQL = f"""
WITH {DAILY_HISTORY_SQL_CTE},
f AS (SELECT date, revenue, lag(revenue, 365) OVER (ORDER BY date) AS l365,
             CASE WHEN count(revenue) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) >= 30
                  THEN avg(revenue) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) END AS m90
      FROM h)
SELECT CASE WHEN date < DATE '2022-01-01' THEN 'train' ELSE 'validation' END AS split,
       min(date) AS start_date, max(date) AS end_date, count(*) AS rows
FROM f WHERE revenue IS NOT NULL AND l365 IS NOT NULL AND m90 IS NOT NULL GROUP BY 1
"""


def horizon_dates(history: DataFrame, days: int = HORIZON_DAYS, keys=()) -> DataFrame:
    """The ``days`` consecutive days after each series' last date, with 1-based ``position``."""
    last = history.groupBy(*keys).agg(F.max("date").alias("_last"))
    return last.select(*keys, F.posexplode(F.sequence(F.date_add("_last", 1), F.date_add("_last", days)))
                       .alias("_pos", "date")).select(*keys, (F.col("_pos") + 1).alias("position"), "date")


def append_horizon(history: DataFrame, future_dates: DataFrame) -> DataFrame:
    """History rows plus future dates with null targets; ``is_future`` tells them apart."""
    h = history.withColumn("is_future", F.lit(False))
    fut = future_dates.drop("position").withColumn("is_future", F.lit(True))
    return h.unionByName(fut, allowMissingColumns=True)


APPEND_HORIZON_SQL = f"""
WITH {DAILY_HISTORY_SQL_CTE}
SELECT date, revenue, cogs, false AS is_future FROM h
UNION ALL
SELECT CAST(unnest(generate_series((SELECT max(date) FROM h) + INTERVAL 1 DAY,
                                   (SELECT max(date) FROM h) + INTERVAL 548 DAY, INTERVAL 1 DAY)) AS DATE),
       NULL::DOUBLE, NULL::DOUBLE, true
"""


def series_quality(days_with_lines: DataFrame) -> DataFrame:
    """Bounds, totals, expected and observed days, missing days and repeated dates of a daily series."""
    per_date = days_with_lines.groupBy("date").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.sum("revenue").alias("_rev"), F.sum("cogs").alias("_cogs"))
    df = per_date.agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                      F.sum("_rev").cast("double").alias("revenue_total"),
                      F.sum("_cogs").cast("double").alias("cogs_total"),
                      F.count(F.lit(1)).alias("observed_rows"),
                      F.count_if(F.col("_n") > 1).alias("duplicate_dates"))
    return df.select("start_date", "end_date", "revenue_total", "cogs_total",
                     (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("expected_days"),
                     "observed_rows",
                     ((F.datediff("end_date", "start_date") + 1) - F.col("observed_rows")).cast("bigint")
                     .alias("missing_days"),
                     F.col("duplicate_dates").cast("bigint").alias("duplicate_dates"))


SERIES_QUALITY_SQL = """
WITH d AS (SELECT o.order_date AS date, sum(i.quantity * i.unit_price) AS rev, sum(i.quantity * p.cogs) AS cg
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
           LEFT JOIN products p ON i.product_id = p.product_id GROUP BY 1)
SELECT min(date) AS start_date, max(date) AS end_date, CAST(sum(rev) AS DOUBLE) AS revenue_total,
       CAST(sum(cg) AS DOUBLE) AS cogs_total, CAST(max(date) - min(date) + 1 AS BIGINT) AS expected_days,
       count(*) AS observed_rows, CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(0 AS BIGINT) AS duplicate_dates
FROM d
"""
