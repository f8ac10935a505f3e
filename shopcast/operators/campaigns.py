"""What promotion campaigns sold, and how well web traffic announces revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions import measures as M
from shopcast.functions.labels import normalize_label, sql_normalize
from shopcast.session import materialize


def promo_campaign_results(promotions: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, discounts and misplaced uses of every campaign and of every unknown code on a line.

    A line counts in full for each of its codes, once if both are equal.  A line
    is off-date outside the campaign's first and last day, and off-category if
    the campaign names another category than the known product has.  A campaign
    repeated in ``promotions`` runs from its first start to its last end.
    """
    campaigns = promotions.where(F.col("promo_id").isNotNull()).groupBy("promo_id").agg(
        F.min("start_date").alias("start"), F.max("end_date").alias("end"),
        F.min(normalize_label("applicable_category")).alias("wanted"))
    categories = products.groupBy("product_id").agg(F.min(normalize_label("category")).alias("category"))
    codes = F.array_distinct(F.array_compact(F.array("promo_id", "promo_id_2")))
    lines = (items.select("order_id", "product_id", "quantity", M.gross().alias("gross"), M.discount().alias("disc"),
                          F.explode(codes).alias("promo_id"))
             .join(orders.select("order_id", "order_date", "customer_id"), "order_id")
             .join(categories, "product_id", "left"))
    used = lines.join(campaigns, "promo_id", "left")
    on_date = F.coalesce(F.col("order_date").between(F.col("start"), F.col("end")), F.lit(False))
    sold = used.groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"), F.sum("quantity").alias("units"),
        F.sum("gross").alias("revenue"), F.sum("disc").alias("discount"),
        F.count_if(~on_date).alias("off_date_lines"),
        F.count_if(F.col("category") != F.col("wanted")).alias("off_category_lines"))
    every = campaigns.select("promo_id", F.lit(True).alias("_known")).join(sold, "promo_id", "full")
    known = F.coalesce("_known", F.lit(False))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    money = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    return every.select("promo_id", known.alias("known"), *map(count, ("lines", "orders", "customers", "units")),
                        money("revenue"), money("discount"),
                        *[F.when(known, count(c)).alias(c) for c in ("off_date_lines", "off_category_lines")])


PROMO_CAMPAIGN_RESULTS_SQL = f"""
WITH c AS (SELECT promo_id, min(start_date) AS s, max(end_date) AS e, min({sql_normalize('applicable_category')}) AS wanted
           FROM promotions WHERE promo_id IS NOT NULL GROUP BY 1),
p AS (SELECT product_id, min({sql_normalize('category')}) AS category FROM products GROUP BY 1),
u AS (SELECT *, promo_id AS code FROM order_items WHERE promo_id IS NOT NULL
      UNION ALL SELECT *, promo_id_2 FROM order_items WHERE promo_id_2 IS NOT NULL AND promo_id_2 IS DISTINCT FROM promo_id),
a AS (SELECT u.code, count(*) AS n, count(DISTINCT u.order_id) AS orders, count(DISTINCT o.customer_id) AS customers,
             sum(quantity) AS units, sum(quantity * unit_price) AS revenue, sum(coalesce(discount_amount, 0)) AS discount,
             count(*) FILTER (WHERE NOT coalesce(o.order_date BETWEEN c.s AND c.e, false)) AS off_date,
             count(*) FILTER (WHERE p.category <> c.wanted) AS off_category
      FROM u JOIN shop_orders o ON u.order_id = o.order_id LEFT JOIN p ON u.product_id = p.product_id
      LEFT JOIN c ON u.code = c.promo_id GROUP BY 1)
SELECT coalesce(c.promo_id, a.code) AS promo_id, c.promo_id IS NOT NULL AS known, coalesce(n, 0) AS lines,
       coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers, CAST(coalesce(units, 0) AS BIGINT) AS units,
       coalesce(CAST(revenue AS DOUBLE), 0) AS revenue, coalesce(CAST(discount AS DOUBLE), 0) AS discount,
       CASE WHEN c.promo_id IS NOT NULL THEN coalesce(off_date, 0) END AS off_date_lines,
       CASE WHEN c.promo_id IS NOT NULL THEN coalesce(off_category, 0) END AS off_category_lines
FROM c FULL JOIN a ON c.promo_id = a.code
"""


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation of the rows that have both values; null if either side is constant."""
    a, b = F.when(F.col(y).isNotNull(), F.col(x)), F.when(F.col(x).isNotNull(), F.col(y))
    return F.when((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), F.corr(a, b))


def traffic_lead_profile(traffic: DataFrame, items: DataFrame, orders: DataFrame, max_lead: int = 28, change_days: int = 7) -> DataFrame:
    """How a day's sessions go with the revenue 0 to ``max_lead`` days later, as levels and as changes.

    Both tables are reduced to days first, and the days are written, because
    they meet themselves ``change_days`` earlier.  Days without rows have no value.
    """
    sessions = traffic.where(F.col("date").isNotNull()).groupBy("date").agg(F.sum("sessions").cast("double").alias("sessions"))
    lines = items.select("order_id", M.gross().alias("gross")).join(orders.select("order_id", F.col("order_date").alias("date")), "order_id")
    revenue = lines.where(F.col("date").isNotNull()).groupBy("date").agg(M.as_double(F.sum("gross")).alias("revenue"))

    def with_change(days: DataFrame, value: str) -> DataFrame:
        days = materialize(days, f"daily-{value}")
        earlier = days.select(F.date_add("date", change_days).alias("date"), F.col(value).alias("_before"))
        return days.join(earlier, "date", "left").select("date", value, (F.col(value) - F.col("_before")).alias(f"{value}_change"))

    ahead = with_change(sessions, "sessions").withColumn("lead_days", F.explode(F.sequence(F.lit(0), F.lit(max_lead))))
    pairs = ahead.withColumn("date", F.date_add("date", F.col("lead_days"))).join(with_change(revenue, "revenue"), "date")
    scores = pairs.groupBy("lead_days").agg(
        F.count_if(F.col("sessions").isNotNull() & F.col("revenue").isNotNull()).alias("_pairs"),
        _correlation("sessions", "revenue").alias("correlation"),
        _correlation("sessions_change", "revenue_change").alias("change_correlation"))
    leads = traffic.sparkSession.range(max_lead + 1).select(F.col("id").cast("int").alias("lead_days"))
    return leads.join(scores, "lead_days", "left").select(
        "lead_days", F.coalesce("_pairs", F.lit(0)).cast("bigint").alias("pairs"), "correlation", "change_correlation")


TRAFFIC_LEAD_PROFILE_SQL = """
WITH s AS (SELECT date, CAST(sum(sessions) AS DOUBLE) AS v FROM web_traffic GROUP BY 1),
r AS (SELECT o.order_date AS date, CAST(sum(i.quantity * i.unit_price) AS DOUBLE) AS v
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1),
sc AS (SELECT s.*, s.v - b.v AS change FROM s LEFT JOIN s b ON b.date = CAST(s.date - INTERVAL 7 DAY AS DATE)),
rc AS (SELECT r.*, r.v - b.v AS change FROM r LEFT JOIN r b ON b.date = CAST(r.date - INTERVAL 7 DAY AS DATE)),
k AS (SELECT CAST(unnest(range(0, 29)) AS INTEGER) AS lead_days),
j AS (SELECT k.lead_days, sc.v AS s, sc.change AS ds, rc.v AS r, rc.change AS dr
      FROM k LEFT JOIN sc ON true LEFT JOIN rc ON rc.date = sc.date + k.lead_days)
SELECT lead_days, count(*) FILTER (WHERE s IS NOT NULL AND r IS NOT NULL) AS pairs, corr(s, r) AS correlation,
       corr(ds, dr) AS change_correlation
FROM j GROUP BY 1
"""
