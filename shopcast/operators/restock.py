"""Expected demand per product over the next weeks, next to the stock on hand."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.operators.models import fit_least_squares, linear_prediction
from shopcast.operators.ranking import global_rank

#: Demand is described by its daily mean over these numbers of past days.
WINDOWS = (7, 28, 91, 364)
#: Weeks whose same weekdays are averaged.
WEEKS = 8
FEATURES = (*[f"mean_{w}" for w in WINDOWS], "weekday_mean")


def demand_rows(daily: DataFrame, origins: Sequence[dt.date], first: dt.date, horizon: int = 28) -> DataFrame:
    """(product_id, origin, date, features): what is known on each origin day about the ``horizon`` days after it.

    ``daily`` has the units of every product and day with lines; other days count
    as 0.  No day-by-day panel is built: every sale adds to the sums of the
    origins that it precedes.  Means cover the days since ``first`` where a window is longer.
    """
    known = F.array(*[F.struct(F.lit(o).alias("origin"), F.lit((o - first).days + 1).alias("days")) for o in origins])
    age = F.datediff("o.origin", "date")
    sales = daily.withColumn("o", F.explode(known)).where((age >= 0) & (age < max(WINDOWS)))

    def mean(days: int, steps: int = 1, offset: Column | None = None) -> Column:
        inside = age < days if offset is None else (age < days) & (age % steps == offset)
        # a weekday has one day in each of the window's weeks
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)) / F.greatest(F.lit(1), F.floor(F.least(F.lit(days), F.first("o.days")) / steps))

    weekdays = F.array(*[mean(7 * WEEKS, 7, F.lit(k)) for k in range(7)])  # by age modulo 7
    sums = sales.groupBy("product_id", "o.origin").agg(*[mean(w).alias(f"mean_{w}") for w in WINDOWS], weekdays.alias("_weekdays"))
    ahead = sums.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select("product_id", "origin", F.date_add("origin", F.col("_ahead")).alias("date"), *[f"mean_{w}" for w in WINDOWS],
                        F.get("_weekdays", F.pmod(-F.col("_ahead"), F.lit(7))).alias("weekday_mean"))


def fit_demand(daily: DataFrame, origins: Sequence[dt.date], first: dt.date, horizon: int = 28) -> Column:
    """The predicted units of a row of :func:`demand_rows`, by one least-squares model across all products.

    With no origin to learn from, the mean of the last 28 days is predicted.
    """
    fitted = None
    if origins:
        rows = demand_rows(daily, origins, first, horizon).join(daily, ["product_id", "date"], "left")
        fitted = fit_least_squares(rows.fillna(0, ["units"]), FEATURES, "units")
    if fitted is None:
        return F.col("mean_28")
    return F.greatest(linear_prediction(FEATURES, *fitted), F.lit(0.0))


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Each product's latest snapshot date and the lowest stock reported for it."""
    latest = inventory.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max(F.struct("snapshot_date", (-F.col("stock_on_hand")).alias("less"))).alias("s"))
    return latest.select("product_id", "s.snapshot_date", (-F.col("s.less")).cast("int").alias("stock_on_hand"))


def restock_ranking(stock: DataFrame, predictions: DataFrame) -> DataFrame:
    """Products by how many units they will lack; those without predictions are expected to sell none."""
    expected = predictions.groupBy("product_id").agg(F.sum("units").alias("expected_units"))
    lacking = stock.join(expected, "product_id", "left").fillna(0.0, ["expected_units"])
    lacking = lacking.withColumn("shortfall", F.greatest(F.col("expected_units") - F.coalesce("stock_on_hand", F.lit(0)), F.lit(0.0)))
    ranked = global_rank(lacking, [F.col("shortfall").desc(), F.col("product_id")])
    return ranked.select("product_id", "snapshot_date", "stock_on_hand", "expected_units", "shortfall", F.col("rank").cast("int").alias("rank"))
