"""shopcast: retail analytics and demand forecasting on Spark.

The library audits the tables of an online shop, computes business metrics
(revenue, channels, returns, delivery, inventory, seasonality, RFM, cohorts),
builds past-only daily features and trains, backtests, explains, blends and
exports forecasts of daily revenue and cost of goods.  Every function takes
and returns Spark DataFrames; nothing is collected to the driver except model
parameters and small per-column statistics.
"""

__version__ = "0.1.0"
