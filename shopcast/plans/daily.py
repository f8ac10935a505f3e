"""Daily series queries: the sales history, its calendar checks, daily signals and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import seasonality, signals, timeseries
from shopcast.operators.views import sales_lines
from shopcast.plans.business import _lines
from shopcast.session import deal, materialize
from shopcast.sources.tables import read_table


def daily_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per calendar day: revenue, cogs (null on days without lines) and has_lines."""
    return timeseries.daily_history(_lines(spark, root))


def observed_days(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.observed_days(_lines(spark, root))


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    items, orders = read_table(spark, root, "order_items"), read_table(spark, root, "shop_orders")
    days = orders.join(items.select("order_id").distinct(), "order_id", "left_semi").select(
        orders["order_date"].alias("date")).distinct()
    return timeseries.missing_dates(materialize(days, "days-with-lines"))


def series_quality(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.series_quality(timeseries.daily_totals_exact(_lines(spark, root)))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    h = daily_history(spark, root)
    return timeseries.calendar_features(h).select("date", *timeseries.CALENDAR_FEATURES)


def target_lags(spark: SparkSession, root: str) -> DataFrame:
    df = timeseries.target_lags(daily_history(spark, root))
    return df.select("date", *[f"{t}_lag_{k}" for t in timeseries.TARGETS for k in timeseries.LAGS])


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    df = timeseries.rolling_stats(daily_history(spark, root))
    return df.select("date", *[f"{name}_{n}" for n in timeseries.ROLL_WINDOWS
                               for name in ("revenue_roll_mean", "revenue_roll_std", "cogs_roll_mean")])


def ewm_features(spark: SparkSession, root: str) -> DataFrame:
    df = timeseries.ewm(daily_history(spark, root))
    return df.select("date", *[f"revenue_ewm_{s}" for s in timeseries.EWM_SPANS])


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.holdout_split(observed_days(spark, root))


def cutoff_split(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.cutoff_split(timeseries.past_features(daily_history(spark, root)))


def append_horizon(spark: SparkSession, root: str) -> DataFrame:
    h = daily_history(spark, root).select("date", "revenue", "cogs")
    return timeseries.append_horizon(h, timeseries.horizon_dates(h)).select("date", "revenue", "cogs", "is_future")


def web_daily(spark: SparkSession, root: str) -> DataFrame:
    return signals.web_daily(read_table(spark, root, "web_traffic"))


def order_daily(spark: SparkSession, root: str) -> DataFrame:
    items, orders, payments = deal("order_id", *(read_table(spark, root, t) for t in ("order_items", "shop_orders", "payments")))
    return signals.order_daily(sales_lines(items, orders, read_table(spark, root, "products")), payments)


def returns_daily(spark: SparkSession, root: str) -> DataFrame:
    return signals.returns_daily(read_table(spark, root, "returns"))


def reviews_daily(spark: SparkSession, root: str) -> DataFrame:
    return signals.reviews_daily(read_table(spark, root, "reviews"))


def shipments_daily(spark: SparkSession, root: str) -> DataFrame:
    return signals.shipments_daily(read_table(spark, root, "shipments"))


def promo_calendar(spark: SparkSession, root: str) -> DataFrame:
    return signals.promo_calendar(signals.history_days(_lines(spark, root)), read_table(spark, root, "promotions"))


def inventory_daily(spark: SparkSession, root: str, lag_months: int = 0) -> DataFrame:
    return signals.inventory_daily(signals.history_days(_lines(spark, root)), read_table(spark, root, "inventory"),
                                   lag_months)


def daily_signals(spark: SparkSession, root: str) -> DataFrame:
    """The 43 daily signals on every day of the sales history."""
    # The day range comes from the day-grain order signals, written once, so the lines join
    # (the largest shuffle of the plan) is not repeated by every branch that needs the days.
    orders = materialize(order_daily(spark, root), "order-signals")
    days = signals.history_days(orders, "date")
    sources = {
        "promo": signals.promo_calendar(days, read_table(spark, root, "promotions")),
        "inventory": signals.inventory_daily(days, read_table(spark, root, "inventory")),
        "web": signals.web_daily(read_table(spark, root, "web_traffic")),
        "orders": orders,
        "returns": signals.returns_daily(read_table(spark, root, "returns")),
        "reviews": signals.reviews_daily(read_table(spark, root, "reviews")),
        "shipments": signals.shipments_daily(read_table(spark, root, "shipments")),
    }
    return signals.daily_signals(days, sources)


def signal_lags(spark: SparkSession, root: str) -> DataFrame:
    return signals.signal_lags(daily_signals(spark, root))


def seasonality_profile(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.seasonality_profile(observed_days(spark, root))


def seasonal_index(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.seasonal_index(observed_days(spark, root))


def seasonal_index_matrix(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.seasonal_index_matrix(seasonal_index(spark, root))


def month_year_share(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.month_year_share(timeseries.daily_totals_exact(_lines(spark, root)))


def season_ranking(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.season_ranking(month_year_share(spark, root))
