"""Daily operational signals: promotions, inventory, traffic, orders, returns, reviews, shipments.

Each builder reduces a fact table to one row per day with partial
aggregation; distinct counts are planned by Spark as a two-level aggregate,
so a very busy day is spread over many tasks.  ``daily_signals`` joins the
seven daily frames onto the calendar of the sales history (43 signals) and
``signal_lags`` turns them into past-only features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions import measures as M
from shopcast.functions.calendar import month_start
from shopcast.functions.labels import normalize_label, sql_normalize
from shopcast.operators.metrics import _weighted, inventory_measures
from shopcast.operators.timeseries import DAILY_HISTORY_SQL_CTE

N = sql_normalize


def history_days(lines: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Every calendar day from the first to the last order date with lines.

    ``lines`` may be any frame of dated lines, or a day-grain frame derived
    from them (``date_col='date'``), which lets one plan share the lines join.
    """
    b = lines.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return b.select(F.explode(F.sequence("_lo", "_hi")).alias("date"))


_HISTORY_DAYS_CTE = """
hd AS (SELECT CAST(unnest(generate_series(min(o.order_date), max(o.order_date), INTERVAL 1 DAY)) AS DATE) AS date
       FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id)
"""


def web_daily(traffic: DataFrame) -> DataFrame:
    """Per day: sessions, visitors, views, session-weighted bounce and duration, sources, views per session."""
    df = traffic.groupBy("date").agg(
        F.sum("sessions").alias("sessions"), F.sum("unique_visitors").alias("visitors"),
        F.sum("page_views").alias("views"), _weighted("bounce_rate", "sessions").alias("bounce_rate"),
        _weighted("avg_session_duration_sec", "sessions").alias("avg_duration"),
        F.countDistinct(normalize_label("traffic_source")).alias("sources"))
    return df.withColumn("views_per_session", M.ratio("views", "sessions"))


WEB_DAILY_SQL = f"""
SELECT date, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(unique_visitors) AS BIGINT) AS visitors,
       CAST(sum(page_views) AS BIGINT) AS views,
       sum(bounce_rate * sessions) / nullif(CAST(sum(CASE WHEN bounce_rate IS NOT NULL THEN sessions END) AS DOUBLE), 0) AS bounce_rate,
       sum(avg_session_duration_sec * sessions) / nullif(CAST(sum(CASE WHEN avg_session_duration_sec IS NOT NULL THEN sessions END) AS DOUBLE), 0) AS avg_duration,
       count(DISTINCT {N('traffic_source')}) AS sources,
       CAST(sum(page_views) AS DOUBLE) / nullif(CAST(sum(sessions) AS DOUBLE), 0) AS views_per_session
FROM web_traffic GROUP BY date
"""


def order_daily(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order date: orders, products, categories, lines, units, discounts, payments and line means.

    ``payment`` adds each line's order payment (all payment rows of the order,
    copies included) once per line; ``mean_installments`` averages the order's
    instalments over lines that have a payment.
    """
    pay = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_pay"),
                                           F.max("installments").alias("_inst"))
    df = lines.join(pay, "order_id", "left")
    rate = F.when(F.col("gross") > 0, F.col("discount").cast("double") / F.col("gross").cast("double"))
    return (df.groupBy(F.col("order_date").alias("date")).agg(
        F.countDistinct("order_id").alias("orders"), F.countDistinct("product_id").alias("products"),
        F.countDistinct("category").alias("categories"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("discount").cast("double").alias("discount"),
        F.sum("_pay").cast("double").alias("payment"),
        M.decimal_mean("unit_price").alias("mean_unit_price"),
        F.avg(rate).alias("mean_discount_rate"), F.avg("has_promo").alias("promo_share"),
        F.avg("_inst").alias("mean_installments")))


ORDER_DAILY_SQL = f"""
WITH pay AS (SELECT order_id, sum(payment_value) AS pay, max(installments) AS inst FROM payments GROUP BY order_id),
l AS (SELECT o.order_date AS date, i.order_id, i.product_id, {N('p.category')} AS category, i.quantity,
             i.unit_price, coalesce(i.discount_amount, 0) AS discount, i.quantity * i.unit_price AS gross,
             CASE WHEN i.promo_id IS NOT NULL THEN 1 ELSE 0 END AS has_promo, pay.pay, pay.inst
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
      LEFT JOIN products p ON i.product_id = p.product_id LEFT JOIN pay ON i.order_id = pay.order_id)
SELECT date, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
       count(DISTINCT category) AS categories, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(discount) AS DOUBLE) AS discount, CAST(sum(pay) AS DOUBLE) AS payment,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS mean_unit_price,
       avg(CASE WHEN gross > 0 THEN CAST(discount AS DOUBLE) / CAST(gross AS DOUBLE) END) AS mean_discount_rate,
       avg(has_promo) AS promo_share, avg(inst) AS mean_installments
FROM l GROUP BY date
"""


def returns_daily(returns: DataFrame) -> DataFrame:
    """Per return date: distinct returns and reasons, returned quantity and refunds (0 if all null)."""
    return returns.groupBy(F.col("return_date").alias("date")).agg(
        F.countDistinct("return_id").alias("returns"),
        F.countDistinct(normalize_label("return_reason")).alias("reasons"),
        F.sum("return_quantity").cast("bigint").alias("quantity"),
        F.coalesce(F.sum("refund_amount").cast("double"), F.lit(0.0)).alias("refund"))


RETURNS_DAILY_SQL = f"""
SELECT return_date AS date, count(DISTINCT return_id) AS returns, count(DISTINCT {N('return_reason')}) AS reasons,
       CAST(sum(return_quantity) AS BIGINT) AS quantity, coalesce(CAST(sum(refund_amount) AS DOUBLE), 0.0) AS refund
FROM returns GROUP BY return_date
"""


def reviews_daily(reviews: DataFrame, low: int = 2) -> DataFrame:
    """Per review date: distinct reviews, mean rating and the share of rows rated <= ``low``."""
    return reviews.groupBy(F.col("review_date").alias("date")).agg(
        F.countDistinct("review_id").alias("reviews"), F.avg("rating").alias("mean_rating"),
        F.avg(F.when(F.col("rating") <= low, 1.0).otherwise(0.0)).alias("low_share"))


REVIEWS_DAILY_SQL = """
SELECT review_date AS date, count(DISTINCT review_id) AS reviews, avg(rating) AS mean_rating,
       avg(CASE WHEN rating <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM reviews GROUP BY review_date
"""


def shipments_daily(shipments: DataFrame) -> DataFrame:
    """Per ship date: distinct orders, mean delivery delay, total and mean fee."""
    return shipments.groupBy(F.col("ship_date").alias("date")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.avg(F.datediff("delivery_date", "ship_date")).alias("mean_delay"),
        F.sum("shipping_fee").cast("double").alias("total_fee"),
        M.decimal_mean("shipping_fee").alias("mean_fee"))


SHIPMENTS_DAILY_SQL = """
SELECT ship_date AS date, count(DISTINCT order_id) AS orders, avg(delivery_date - ship_date) AS mean_delay,
       CAST(sum(shipping_fee) AS DOUBLE) AS total_fee, CAST(sum(shipping_fee) AS DOUBLE) / count(shipping_fee) AS mean_fee
FROM shipments GROUP BY ship_date
"""


def promo_days(promotions: DataFrame) -> DataFrame:
    """One row per promotion and active day (inclusive bounds; null or reversed bounds never active)."""
    p = promotions.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                         & (F.col("start_date") <= F.col("end_date")))
    return p.select("promo_id", normalize_label("promo_type").alias("promo_type"),
                    normalize_label("promo_channel").alias("promo_channel"),
                    normalize_label("applicable_category").alias("category"),
                    F.explode(F.sequence("start_date", "end_date")).alias("date"))


def promo_calendar(days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Distinct active campaigns, types, channels and categories per day; idle days are 0.

    The interval join is expanded to days and joined on date, which keeps it
    an equi-join instead of a nested-loop range join.
    """
    active = promo_days(promotions).groupBy("date").agg(
        F.countDistinct("promo_id").alias("active_promos"), F.countDistinct("promo_type").alias("promo_types"),
        F.countDistinct("promo_channel").alias("promo_channels"), F.countDistinct("category").alias("categories"))
    cols = ["active_promos", "promo_types", "promo_channels", "categories"]
    df = days.select("date").join(active, "date", "left")
    return df.select("date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


PROMO_CALENDAR_SQL = f"""
WITH {_HISTORY_DAYS_CTE},
pd AS (SELECT promo_id, {N('promo_type')} AS promo_type, {N('promo_channel')} AS promo_channel,
              {N('applicable_category')} AS category,
              CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
       FROM promotions WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
a AS (SELECT date, count(DISTINCT promo_id) AS ap, count(DISTINCT promo_type) AS pt,
             count(DISTINCT promo_channel) AS pc, count(DISTINCT category) AS ct FROM pd GROUP BY date)
SELECT hd.date, CAST(coalesce(ap, 0) AS BIGINT) AS active_promos, CAST(coalesce(pt, 0) AS BIGINT) AS promo_types,
       CAST(coalesce(pc, 0) AS BIGINT) AS promo_channels, CAST(coalesce(ct, 0) AS BIGINT) AS categories
FROM hd LEFT JOIN a ON hd.date = a.date
"""


def inventory_monthly(inventory: DataFrame) -> DataFrame:
    """The ten inventory measures per snapshot month."""
    return inventory.groupBy(month_start("snapshot_date").alias("month")).agg(*inventory_measures())


INVENTORY_COLUMNS = ("stock_on_hand", "units_received", "units_sold", "stockout_days", "days_of_supply",
                     "fill_rate", "stockout_rate", "overstock_rate", "reorder_rate", "sell_through_rate")


def inventory_daily(days: DataFrame, inventory: DataFrame, lag_months: int = 0) -> DataFrame:
    """Monthly inventory figures repeated on each day; ``lag_months=1`` uses the previous month's.

    A month-end snapshot describes its whole month, so with ``lag_months=0`` a
    day sees figures that include later days of its month.
    """
    m = inventory_monthly(inventory)
    d = days.select("date").withColumn("month", F.add_months(month_start("date"), -lag_months))
    return d.join(m, "month", "left").select("date", *INVENTORY_COLUMNS)


INVENTORY_DAILY_SQL = f"""
WITH {_HISTORY_DAYS_CTE},
m AS (SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
             CAST(sum(stock_on_hand) AS BIGINT) AS stock_on_hand, CAST(sum(units_received) AS BIGINT) AS units_received,
             CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(stockout_days) AS BIGINT) AS stockout_days,
             avg(days_of_supply) AS days_of_supply, avg(fill_rate) AS fill_rate, avg(stockout_flag) AS stockout_rate,
             avg(overstock_flag) AS overstock_rate, avg(reorder_flag) AS reorder_rate,
             avg(sell_through_rate) AS sell_through_rate
      FROM inventory GROUP BY 1)
SELECT hd.date, m.stock_on_hand, m.units_received, m.units_sold, m.stockout_days, m.days_of_supply, m.fill_rate,
       m.stockout_rate, m.overstock_rate, m.reorder_rate, m.sell_through_rate
FROM hd LEFT JOIN m ON CAST(date_trunc('month', hd.date) AS DATE) = m.month
"""

# The 43 daily signals: (source frame, column in it, signal name, zero-filled when the day is absent).
SIGNALS = (
    ("promo", "active_promos", "promo_active_campaigns", True),
    ("promo", "promo_types", "promo_active_types", True),
    ("promo", "promo_channels", "promo_active_channels", True),
    ("promo", "categories", "promo_active_categories", True),
    *[("inventory", c, f"inv_{c}", False) for c in INVENTORY_COLUMNS],
    ("web", "sessions", "web_sessions", True),
    ("web", "visitors", "web_visitors", True),
    ("web", "views", "web_page_views", True),
    ("web", "bounce_rate", "web_bounce_rate", False),
    ("web", "avg_duration", "web_avg_duration", False),
    ("web", "sources", "web_sources", True),
    ("web", "views_per_session", "web_views_per_session", False),
    ("orders", "orders", "order_count", True),
    ("orders", "products", "order_products", True),
    ("orders", "categories", "order_categories", True),
    ("orders", "lines", "order_lines", True),
    ("orders", "quantity", "order_quantity", True),
    ("orders", "discount", "order_discount_total", True),
    ("orders", "payment", "order_payment_total", True),
    ("orders", "mean_unit_price", "order_mean_unit_price", False),
    ("orders", "mean_discount_rate", "order_mean_discount_rate", False),
    ("orders", "promo_share", "order_promo_share", False),
    ("orders", "mean_installments", "order_mean_installments", False),
    ("returns", "returns", "return_count", True),
    ("returns", "reasons", "return_reasons", True),
    ("returns", "quantity", "return_quantity", True),
    ("returns", "refund", "return_refund_total", True),
    ("reviews", "reviews", "review_count", True),
    ("reviews", "mean_rating", "review_mean_rating", False),
    ("reviews", "low_share", "review_low_share", False),
    ("shipments", "orders", "shipped_orders", True),
    ("shipments", "mean_delay", "ship_mean_delay", False),
    ("shipments", "total_fee", "ship_fee_total", True),
    ("shipments", "mean_fee", "ship_mean_fee", False),
)
SIGNAL_NAMES = tuple(s[2] for s in SIGNALS)


def daily_signals(days: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Join the seven daily frames on date into the 43 signals.

    Counts and totals of absent days become 0; rates, means and every
    inventory column stay null.  Each source is already one row per day, so
    the joins are day-grain and bounded by the calendar.
    """
    df = days.select("date")
    for name in ("promo", "inventory", "web", "orders", "returns", "reviews", "shipments"):
        picked = [(col, sig) for src, col, sig, _ in SIGNALS if src == name]
        part = sources[name].select("date", *[F.col(c).alias(s) for c, s in picked])
        df = df.join(part, "date", "left")
    zero = {sig: F.coalesce(F.col(sig), F.lit(0)) for _, _, sig, z in SIGNALS if z}
    return df.withColumns(zero).select("date", *SIGNAL_NAMES)


def signal_lag_columns(signals=SIGNAL_NAMES, keys=()) -> dict:
    """Lag 1 and the mean of the previous 7 rows (at least 2 non-null) of every signal."""
    w = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    w7 = w.rowsBetween(-7, -1)
    cols = {}
    for s in signals:
        cols[f"{s}_lag_1"] = F.lag(s, 1).over(w)
        cols[f"{s}_roll_mean_7"] = F.when(F.count(s).over(w7) >= 2, F.avg(s).over(w7))
    return cols


def signal_lags(signals: DataFrame, keys=()) -> DataFrame:
    """Past-only signal features: date plus 86 columns."""
    names = [c for c in signals.columns if c not in ("date", *keys)]
    return signals.select(*keys, "date", *[v.alias(k) for k, v in signal_lag_columns(names, keys).items()])
