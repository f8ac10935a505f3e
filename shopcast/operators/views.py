"""Shared analytical views: line measures and the enriched line, return and review frames.

Joins follow the table grain: order lines are inner-joined to their orders
(lines of unknown orders are dropped) and left-joined to the catalogue, so a
line of an unknown product keeps its revenue with null cost and attributes.
The catalogue tables (products, geography) are small and bounded, so Spark's
size-checked broadcast picks them up; order-to-line joins shuffle on order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions import measures as M
from shopcast.functions.buckets import delay_bucket
from shopcast.functions.calendar import month_abbr, month_start, quarter_label, weekday_abbr
from shopcast.functions.labels import normalize_label, sql_normalize
from shopcast.session import materialize

N = sql_normalize


def line_measures(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, discount, cost, margin and promotion flag of every order line (repeats kept)."""
    p = products.select("product_id", "cogs")
    df = items.join(p, "product_id", "left")
    df = df.withColumns({"_gross": M.gross(), "_disc": M.discount(), "_cost": M.cost()})
    return df.select(
        "order_id", "product_id", "quantity",
        M.as_double("_gross").alias("gross"),
        M.as_double(F.col("_gross") - F.col("_disc")).alias("net"),
        M.as_double("_cost").alias("cost"),
        M.as_double(F.col("_gross") - F.col("_cost")).alias("margin"),
        F.when(F.col("_gross") > 0, F.col("_disc").cast("double") / F.col("_gross").cast("double"))
        .alias("discount_rate"),
        F.when(F.col("promo_id").isNotNull(), 1).otherwise(0).alias("has_promo"),
    )


LINE_MEASURES_SQL = """
SELECT i.order_id, i.product_id, i.quantity,
       CAST(i.quantity * i.unit_price AS DOUBLE) AS gross,
       CAST(i.quantity * i.unit_price - coalesce(i.discount_amount, 0) AS DOUBLE) AS net,
       CAST(i.quantity * p.cogs AS DOUBLE) AS cost,
       CAST(i.quantity * i.unit_price - i.quantity * p.cogs AS DOUBLE) AS margin,
       CASE WHEN i.quantity * i.unit_price > 0
            THEN CAST(coalesce(i.discount_amount, 0) AS DOUBLE) / CAST(i.quantity * i.unit_price AS DOUBLE) END
         AS discount_rate,
       CASE WHEN i.promo_id IS NOT NULL THEN 1 ELSE 0 END AS has_promo
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
"""


def sales_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their order and product attributes and exact decimal measures.

    Inner join to orders (any status), left join to products; labels normalised.
    Columns: order_id, order_date, customer_id, zip, order_status, order_source,
    device_type, product_id, category, segment, size, price, cogs_unit, quantity,
    unit_price, discount, promo_id, has_promo, gross, net, cost (decimals).
    """
    o = orders.select("order_id", "order_date", "customer_id", "zip",
                      normalize_label("order_status").alias("order_status"),
                      normalize_label("order_source").alias("order_source"),
                      normalize_label("device_type").alias("device_type"))
    p = products.select("product_id",
                        normalize_label("category").alias("category"),
                        normalize_label("segment").alias("segment"),
                        normalize_label("size").alias("size"),
                        "price", F.col("cogs").alias("cogs_unit"))
    df = items.join(o, "order_id", "inner").join(p, "product_id", "left")
    return df.withColumns({
        "discount": M.discount(),
        "has_promo": F.when(F.col("promo_id").isNotNull(), 1).otherwise(0),
        "gross": M.gross(),
        "net": M.net(),
        "cost": F.col("quantity") * F.col("cogs_unit"),
    })


# The line base shared by the SQL statements of the line-level metrics.
LINES_CTE = f"""
lines AS (
  SELECT i.order_id, o.order_date, o.customer_id, o.zip AS zip,
         {N('o.order_status')} AS order_status,
         {N('o.order_source')} AS order_source, {N('o.device_type')} AS device_type,
         i.product_id, {N('p.category')} AS category, {N('p.segment')} AS segment,
         {N('p.size')} AS size, p.price, p.cogs AS cogs_unit, i.quantity, i.unit_price,
         coalesce(i.discount_amount, 0) AS discount, i.promo_id,
         CASE WHEN i.promo_id IS NOT NULL THEN 1 ELSE 0 END AS has_promo,
         i.quantity * i.unit_price AS gross,
         i.quantity * i.unit_price - coalesce(i.discount_amount, 0) AS net,
         i.quantity * p.cogs AS cost
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN products p ON i.product_id = p.product_id)
"""


def order_lines_enriched(items, orders, products, customers, geography) -> DataFrame:
    """One row per line with order, product, customer and region attributes.

    Region comes from the order's delivery zip, not the customer's home zip.
    """
    lines = sales_lines(items, orders, products)
    c = customers.select("customer_id", normalize_label("age_group").alias("age_group"))
    g = geography.select("zip", normalize_label("region").alias("region"))
    df = lines.join(c, "customer_id", "left").join(g, "zip", "left")
    return df.select(
        "order_id", "order_date", month_start("order_date").alias("month_start"), "customer_id",
        "product_id", "category", "segment", "size", "region", "age_group", "order_source",
        "device_type", "quantity", M.as_double("gross").alias("gross"),
        M.as_double("net").alias("net"), M.as_double("cost").alias("cost"))


ORDER_LINES_ENRICHED_SQL = f"""
WITH {LINES_CTE}
SELECT l.order_id, l.order_date, CAST(date_trunc('month', l.order_date) AS DATE) AS month_start,
       l.customer_id, l.product_id, l.category, l.segment, l.size, {N('g.region')} AS region,
       {N('c.age_group')} AS age_group, l.order_source, l.device_type, l.quantity,
       CAST(l.gross AS DOUBLE) AS gross, CAST(l.net AS DOUBLE) AS net, CAST(l.cost AS DOUBLE) AS cost
FROM lines l LEFT JOIN customers c ON l.customer_id = c.customer_id
LEFT JOIN geography g ON l.zip = g.zip
"""


def returns_enriched(returns, products, orders, geography) -> DataFrame:
    """One row per return with product, order date, channel and region attributes."""
    p = products.select("product_id", normalize_label("category").alias("category"),
                        normalize_label("segment").alias("segment"),
                        normalize_label("size").alias("size"))
    o = orders.select("order_id", "order_date", "zip",
                      normalize_label("order_source").alias("order_source"),
                      normalize_label("device_type").alias("device_type"))
    g = geography.select("zip", normalize_label("region").alias("region"))
    df = (returns.join(p, "product_id", "left").join(o, "order_id", "left")
          .join(g, "zip", "left"))
    return df.select(
        "return_id", "order_id", "product_id", "return_date",
        normalize_label("return_reason").alias("return_reason"), "return_quantity",
        M.as_double("refund_amount").alias("refund_amount"), "category", "segment", "size",
        "order_date", "region", "order_source", "device_type")


RETURNS_ENRICHED_SQL = f"""
SELECT r.return_id, r.order_id, r.product_id, r.return_date, {N('r.return_reason')} AS return_reason,
       r.return_quantity, CAST(r.refund_amount AS DOUBLE) AS refund_amount,
       {N('p.category')} AS category, {N('p.segment')} AS segment, {N('p.size')} AS size,
       o.order_date, {N('g.region')} AS region, {N('o.order_source')} AS order_source,
       {N('o.device_type')} AS device_type
FROM returns r LEFT JOIN products p ON r.product_id = p.product_id
LEFT JOIN shop_orders o ON r.order_id = o.order_id
LEFT JOIN geography g ON o.zip = g.zip
"""


def delay_days(shipments: DataFrame) -> DataFrame:
    """order_id with days from shipping to delivery (null while in transit)."""
    return shipments.withColumn("delay_days", F.datediff("delivery_date", "ship_date"))


def delay_buckets(shipments: DataFrame, edges=(2, 5, 10)) -> DataFrame:
    """Each shipment's delivery delay and its right-closed delay band."""
    df = delay_days(shipments)
    return df.select("order_id", "delay_days", delay_bucket("delay_days", edges).alias("delay_bucket"))


_SQL_BUCKET = """CASE WHEN {d} <= 2 THEN '0-2 days' WHEN {d} <= 5 THEN '3-5 days'
            WHEN {d} <= 10 THEN '6-10 days' WHEN {d} IS NOT NULL THEN '10+ days' END"""

DELAY_BUCKETS_SQL = f"""
SELECT order_id, CAST(delivery_date - ship_date AS INTEGER) AS delay_days,
       {_SQL_BUCKET.format(d='(delivery_date - ship_date)')} AS delay_bucket
FROM shipments
"""


def review_experience(reviews, products, shipments) -> DataFrame:
    """One row per review (repeats kept) with category, delivery delay, band and fee."""
    p = products.select("product_id", normalize_label("category").alias("category"))
    s = delay_days(shipments).select("order_id", "delay_days", "shipping_fee")
    df = reviews.join(p, "product_id", "left").join(s, "order_id", "left")
    return df.select("review_id", "order_id", "product_id", "rating", "review_date", "category",
                     "delay_days", delay_bucket("delay_days").alias("delay_bucket"),
                     M.as_double("shipping_fee").alias("shipping_fee"))


REVIEW_EXPERIENCE_SQL = f"""
SELECT r.review_id, r.order_id, r.product_id, r.rating, r.review_date, {N('p.category')} AS category,
       CAST(s.delivery_date - s.ship_date AS INTEGER) AS delay_days,
       {_SQL_BUCKET.format(d='(s.delivery_date - s.ship_date)')} AS delay_bucket,
       CAST(s.shipping_fee AS DOUBLE) AS shipping_fee
FROM reviews r LEFT JOIN products p ON r.product_id = p.product_id
LEFT JOIN shipments s ON r.order_id = s.order_id
"""


def product_margin(products: DataFrame) -> DataFrame:
    """(price - cogs) / price per product; null when the price is 0."""
    return products.select(
        "product_id",
        F.try_divide((F.col("price") - F.col("cogs")).cast("double"), F.col("price").cast("double"))
        .alias("margin_ratio"))


PRODUCT_MARGIN_SQL = """
SELECT product_id,
       CASE WHEN price <> 0 THEN CAST(price - cogs AS DOUBLE) / CAST(price AS DOUBLE) END AS margin_ratio
FROM products
"""


def repeat_customer_orders(orders: DataFrame) -> DataFrame:
    """Orders of customers with more than one order (any status).

    The per-customer count is a partial aggregate.  Its result is written, so
    that the join reads a plain table: Spark then splits a customer who holds a
    large share of all orders among several tasks.
    """
    repeaters = materialize(orders.groupBy("customer_id").count().where(F.col("count") > 1).select("customer_id"), "repeat-customers")
    return (orders.join(repeaters, "customer_id", "left_semi")
            .select("order_id", "customer_id", "order_date"))


REPEAT_CUSTOMER_ORDERS_SQL = """
SELECT order_id, customer_id, order_date FROM shop_orders
WHERE customer_id IN (SELECT customer_id FROM shop_orders GROUP BY customer_id HAVING count(*) > 1)
"""


def order_gaps(orders: DataFrame) -> DataFrame:
    """Each order's previous order date of the same customer and the gap in days.

    Orders are ordered by (order_date, order_id) within a customer.  Instead of
    one window over all orders of a customer (a heavy buyer would land whole in
    one task), the window runs over the customer's distinct order days, which
    is bounded by the calendar.  An order that is not the first of its day has
    the same day as its predecessor.
    """
    days = orders.groupBy("customer_id", "order_date").agg(F.min("order_id").alias("_first_id"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.withColumn("_prev_day", F.lag("order_date").over(w))
    df = orders.join(days, ["customer_id", "order_date"], "inner")
    prev = F.when(F.col("order_id") == F.col("_first_id"), F.col("_prev_day")).otherwise(F.col("order_date"))
    return df.select("order_id", "customer_id", "order_date",
                     prev.alias("prev_order_date"),
                     F.datediff("order_date", prev).alias("gap_days"))


ORDER_GAPS_SQL = """
SELECT order_id, customer_id, order_date, prev_order_date,
       CAST(order_date - prev_order_date AS INTEGER) AS gap_days
FROM (SELECT order_id, customer_id, order_date,
             lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_date
      FROM shop_orders)
"""

# Label columns cleaned by normalize_labels, per table, with the table's key.
NORMALIZED_LABELS = {
    "customers": ("customer_id", ("gender", "age_group", "acquisition_channel", "city")),
    "shop_orders": ("order_id", ("order_status", "payment_method", "device_type", "order_source")),
    "products": ("product_id", ("category", "segment", "size")),
}


def normalize_labels(tables: dict[str, DataFrame]) -> DataFrame:
    """Long form (table, key, column, value) of the cleaned label columns."""
    parts = []
    for name, (key, cols) in NORMALIZED_LABELS.items():
        df = tables[name].select(F.col(key).cast("bigint").alias("key"),
                                 *[normalize_label(c).alias(c) for c in cols])
        parts.append(df.unpivot(["key"], list(cols), "column", "value")
                     .select(F.lit(name).alias("table"), "key", "column", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NORMALIZE_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", CAST({key} AS BIGINT) AS key, '{c}' AS \"column\", {N(c)} AS value FROM {name}"
    for name, (key, cols) in NORMALIZED_LABELS.items() for c in cols)


def period_labels(orders: DataFrame) -> DataFrame:
    """Month start, quarter label and English month and weekday names per order date."""
    d = orders.select("order_date").distinct()
    return d.select("order_date", month_start("order_date").alias("month_start"),
                    quarter_label("order_date").alias("quarter_label"),
                    month_abbr("order_date").alias("month_abbr"),
                    weekday_abbr("order_date").alias("weekday_abbr"))


PERIOD_LABELS_SQL = """
SELECT order_date, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(year(order_date) AS VARCHAR) || ' Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter_label,
       strftime(order_date, '%b') AS month_abbr, strftime(order_date, '%a') AS weekday_abbr
FROM (SELECT DISTINCT order_date FROM shop_orders)
"""
