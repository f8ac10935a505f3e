"""Seasonality of daily revenue: month and weekday profiles, seasonal index, yearly shares.

Inputs are days with lines (one row per day), so every aggregate and window
here runs on a result bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import WEEKDAY_ABBR

_OBSERVED_CTE = """
d AS (SELECT o.order_date AS date, sum(i.quantity * i.unit_price) AS rev
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1)
"""


def seasonality_profile(days: DataFrame) -> DataFrame:
    """Mean daily revenue by calendar month (1-12) and by weekday (0 = Monday)."""
    month = (days.groupBy(F.month("date").alias("period"))
             .agg(F.avg("revenue").alias("mean_revenue"), F.count(F.lit(1)).alias("days"))
             .withColumn("by", F.lit("month")))
    wday = (days.groupBy(F.weekday("date").alias("period"))
            .agg(F.avg("revenue").alias("mean_revenue"), F.count(F.lit(1)).alias("days"))
            .withColumn("by", F.lit("weekday")))
    return month.unionByName(wday).select("by", "period", "mean_revenue", "days")


SEASONALITY_PROFILE_SQL = f"""
WITH {_OBSERVED_CTE}
SELECT 'month' AS by, CAST(month(date) AS INTEGER) AS period, avg(CAST(rev AS DOUBLE)) AS mean_revenue,
       count(*) AS days FROM d GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(isodow(date) - 1 AS INTEGER), avg(CAST(rev AS DOUBLE)), count(*) FROM d GROUP BY 2
"""


def seasonal_index(days: DataFrame) -> DataFrame:
    """Mean revenue per (month, weekday) cell x 100 / base.

    base is the mean over weekdays of each weekday's mean cell (not the mean day).
    """
    cells = (days.groupBy(F.month("date").alias("month"), F.weekday("date").alias("weekday"))
             .agg(F.avg("revenue").alias("mean_revenue")))
    per_wday = F.avg("mean_revenue").over(Window.partitionBy("weekday"))
    # Each weekday's mean cell appears once per present month; weight back to one vote per weekday.
    df = cells.withColumn("_wday_mean", per_wday).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("weekday")))
    base = F.sum(F.col("_wday_mean") / F.col("_n")).over(Window.partitionBy()) / F.size(
        F.collect_set("weekday").over(Window.partitionBy()))
    df = df.withColumn("_base", base)
    return df.select("month", "weekday", "mean_revenue",
                     F.try_divide(F.col("mean_revenue") * F.lit(100.0), F.col("_base")).alias("index"))


SEASONAL_INDEX_SQL = f"""
WITH {_OBSERVED_CTE},
cells AS (SELECT CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
                 avg(CAST(rev AS DOUBLE)) AS mean_revenue FROM d GROUP BY 1, 2),
wd AS (SELECT weekday, avg(mean_revenue) AS m FROM cells GROUP BY 1),
b AS (SELECT avg(m) AS base FROM wd)
SELECT month, weekday, mean_revenue, mean_revenue * 100.0 / base AS index FROM cells, b
"""

WEEKDAY_COLUMNS = tuple(w.lower() for w in WEEKDAY_ABBR)


def seasonal_index_matrix(index: DataFrame) -> DataFrame:
    """Month-by-weekday matrix of the seasonal index: one row per month, columns mon..sun."""
    from shopcast.operators.reshape import pivot_matrix

    return pivot_matrix(index, "month", "weekday", "index", list(range(7)), WEEKDAY_COLUMNS)


SEASONAL_INDEX_MATRIX_SQL = SEASONAL_INDEX_SQL.replace(
    "SELECT month, weekday, mean_revenue, mean_revenue * 100.0 / base AS index FROM cells, b",
    "SELECT month, " + ", ".join(
        f"max(CASE WHEN weekday = {i} THEN mean_revenue * 100.0 / base END) AS {n}"
        for i, n in enumerate(WEEKDAY_COLUMNS)) + " FROM cells, b GROUP BY month")


def month_year_share(days: DataFrame) -> DataFrame:
    """Each month's percentage of its year's revenue (partial years also total 100)."""
    m = (days.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
         .agg(F.sum("revenue").alias("_rev")))
    return m.select("year", "month", F.col("_rev").cast("double").alias("revenue"),
                    F.try_divide(F.col("_rev").cast("double") * F.lit(100.0),
                                 F.sum("_rev").over(Window.partitionBy("year")).cast("double")).alias("share_pct"))


MONTH_YEAR_SHARE_SQL = f"""
WITH {_OBSERVED_CTE},
m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, sum(rev) AS rev
      FROM d GROUP BY 1, 2)
SELECT year, month, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) * 100.0 / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE) AS share_pct
FROM m
"""


def season_ranking(shares: DataFrame, k: int = 3) -> DataFrame:
    """Mean yearly share per calendar month; the top and bottom ``k`` months (ties by month)."""
    m = shares.groupBy("month").agg(F.avg("share_pct").alias("mean_share"))
    top = m.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_share").desc(), "month")))
    bottom = m.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_share").asc(), "month")))
    return (top.where(F.col("rank") <= k).withColumn("end", F.lit("top"))
            .unionByName(bottom.where(F.col("rank") <= k).withColumn("end", F.lit("bottom")))
            .select("end", "rank", "month", "mean_share"))


SEASON_RANKING_SQL = MONTH_YEAR_SHARE_SQL.replace(
    """SELECT year, month, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) * 100.0 / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE) AS share_pct
FROM m""", """, s AS (SELECT month, CAST(rev AS DOUBLE) * 100.0 / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE) AS share_pct FROM m),
a AS (SELECT month, avg(share_pct) AS mean_share FROM s GROUP BY month)
SELECT 'top' AS "end", CAST(r AS INTEGER) AS rank, month, mean_share
FROM (SELECT *, row_number() OVER (ORDER BY mean_share DESC, month) AS r FROM a) WHERE r <= 3
UNION ALL
SELECT 'bottom', CAST(r AS INTEGER), month, mean_share
FROM (SELECT *, row_number() OVER (ORDER BY mean_share ASC, month) AS r FROM a) WHERE r <= 3""")
