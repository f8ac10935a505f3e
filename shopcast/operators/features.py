"""Feature frames for forecasting.

``forecast_features`` builds the 49 features that are knowable in advance for
every history day and every appended horizon day: calendar parts, target lags,
rolling and exponential means of earlier days, and same-day promotion counts.
``wide_features`` adds the lag-one and seven-day means of the 43 daily
signals (131 past-only features plus the 4 same-day promotion counts).
All are day-grain frames; windows are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.operators import signals, timeseries
from shopcast.operators.timeseries import CALENDAR_FEATURES, PAST_FEATURES

PROMO_FEATURES = ("promo_active_campaigns", "promo_active_types", "promo_active_channels",
                  "promo_active_categories")
ADVANCE_FEATURES = (*CALENDAR_FEATURES, *PAST_FEATURES, *PROMO_FEATURES)
LINEAR_FEATURES = (*PAST_FEATURES, *CALENDAR_FEATURES)


def promo_counts(dates: DataFrame, promotions: DataFrame, keys=()) -> DataFrame:
    """Same-day promotion counts for each (keys, date) row."""
    cal = signals.promo_calendar(dates.select("date").distinct(), promotions)
    cal = cal.select("date", *[F.col(c).alias(n) for c, n in zip(
        ("active_promos", "promo_types", "promo_channels", "categories"), PROMO_FEATURES)])
    return dates.select(*keys, "date").join(cal, "date", "left")


def forecast_features(history: DataFrame, promotions: DataFrame, future_dates: DataFrame | None = None,
                      keys=()) -> DataFrame:
    """History (gap-filled) plus optional future dates with the 49 advance-knowable features.

    ``history`` has keys, date, revenue, cogs (one row per calendar day).
    Future rows carry null targets and ``is_future`` true; their lag and
    rolling features see only earlier rows, so they are what a recursive
    roll-out fills in step by step.
    """
    base = history.select(*keys, "date", "revenue", "cogs")
    if future_dates is not None:
        base = timeseries.append_horizon(base, future_dates.select(*keys, "date"))
    else:
        base = base.withColumn("is_future", F.lit(False))
    feats = timeseries.past_features(base, keys)
    promo = promo_counts(base.select(*keys, "date"), promotions, keys)
    return feats.join(promo, [*keys, "date"], "left").select(
        *keys, "date", "is_future", "revenue", "cogs", *ADVANCE_FEATURES)


def wide_features(history: DataFrame, daily_signal_rows: DataFrame, promotions: DataFrame) -> DataFrame:
    """The wide one-step matrix: 9 calendar + 36 target + 86 signal features + 4 same-day promotion counts."""
    feats = timeseries.past_features(history.select("date", "revenue", "cogs"))
    lags = signals.signal_lags(daily_signal_rows)
    promo = promo_counts(history.select("date"), promotions)
    return feats.join(lags, "date", "left").join(promo, "date", "left")


def wide_feature_names(daily_signal_rows: DataFrame) -> tuple[str, ...]:
    names = [c for c in daily_signal_rows.columns if c != "date"]
    lagged = [n for s in names for n in (f"{s}_lag_1", f"{s}_roll_mean_7")]
    return (*CALENDAR_FEATURES, *PAST_FEATURES, *lagged, *PROMO_FEATURES)


def feature_group(name: str) -> str:
    if name in CALENDAR_FEATURES:
        return "calendar"
    if name in PROMO_FEATURES:
        return "promotion_same_day"
    if "_ewm_" in name:
        return "target_ewm"
    if name.startswith(("revenue_lag_", "cogs_lag_")):
        return "target_lag"
    if name.startswith(("revenue_roll_", "cogs_roll_")):
        return "target_rolling"
    return "signal_" + ("lag" if name.endswith("_lag_1") else "rolling")


def feature_catalog(features: DataFrame, feature_names, same_day_cols=("date", "revenue", "cogs")) -> DataFrame:
    """Every model feature with its group, type and null count; date, targets and same-day signals excluded."""
    names = [n for n in feature_names if n not in same_day_cols]
    types = {f.name: f.dataType.simpleString() for f in features.schema.fields}
    counts = features.agg(*[F.count_if(F.col(n).isNull()).alias(f"c{i}") for i, n in enumerate(names)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("feature"), F.lit(feature_group(n)).alias("group"),
                 F.lit(types[n]).alias("dtype"), F.col(f"c{i}").cast("bigint").alias("null_count"))
        for i, n in enumerate(names)])).alias("s")).select("s.*")
    return stacked.withColumn("position", F.col("position").cast(T.IntegerType()))
