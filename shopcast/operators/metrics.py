"""Business metrics: revenue, channels, returns, delivery, inventory and seasonality.

Every metric aggregates the fact rows first (Spark combines partial
aggregates map-side, so a hot product, customer or day is spread over many
tasks) and only then applies shares, medians and ranks on the small result.
Windows without a partition key are used only on such bounded results
(categories, regions, months, delay bands), never on lines or customers.
Money is summed as exact decimals and converted to double at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions import measures as M
from shopcast.functions.calendar import month_start
from shopcast.functions.labels import normalize_label, sql_normalize
from shopcast.operators.views import LINES_CTE, delay_days

N = sql_normalize


def _all():
    """The whole (small, aggregated) frame as one window."""
    return Window.partitionBy()


def _total_share(df: DataFrame, measure: str, name: str = "share_pct") -> DataFrame:
    """Add 100 x measure / total of the (small, aggregated) frame."""
    return df.withColumn(name, M.pct(F.col(measure), F.sum(measure).over(_all())))


def _rank(order_cols) -> F.Column:
    return F.row_number().over(Window.orderBy(*order_cols))


# ---------------------------------------------------------------- customers and orders

def order_gap_stats(gaps: DataFrame) -> DataFrame:
    """Pooled summary of the days between consecutive orders of each customer.

    Exact quantiles with linear interpolation; Spark's percentile keeps one
    counter per distinct gap, and gaps are bounded by the calendar.
    """
    g = gaps.where(F.col("gap_days").isNotNull()).select(F.col("gap_days").cast("double").alias("g"))
    return g.agg(
        F.count("g").alias("count"), F.avg("g").alias("mean"), F.stddev_samp("g").alias("std"),
        F.min("g").alias("min"), F.percentile("g", F.lit(0.25)).alias("q25"),
        F.percentile("g", F.lit(0.5)).alias("median"), F.percentile("g", F.lit(0.75)).alias("q75"),
        F.max("g").alias("max"))


ORDER_GAP_STATS_SQL = """
WITH gaps AS (
  SELECT CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS DOUBLE) AS g
  FROM shop_orders)
SELECT count(g) AS count, avg(g) AS mean, stddev_samp(g) AS std, min(g) AS min,
       quantile_cont(g, 0.25) AS q25, quantile_cont(g, 0.5) AS median, quantile_cont(g, 0.75) AS q75,
       max(g) AS max
FROM gaps
"""


def orders_by_age_group(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders and mean orders per customer by age group (non-buyers count as 0)."""
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    c = (customers.select("customer_id", normalize_label("age_group").alias("age_group"))
         .where(F.col("age_group").isNotNull()))
    df = c.join(per_customer, "customer_id", "left")
    return (df.groupBy("age_group")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"))
            .withColumn("mean_orders", M.ratio("orders", "customers")))


ORDERS_BY_AGE_GROUP_SQL = f"""
WITH per_customer AS (SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY customer_id),
c AS (SELECT customer_id, {N('age_group')} AS age_group FROM customers)
SELECT c.age_group, count(*) AS customers, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(p.n), 0) AS DOUBLE) / count(*) AS mean_orders
FROM c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
WHERE c.age_group IS NOT NULL GROUP BY c.age_group
"""


def cancelled_payment_mix(orders: DataFrame, status: str = "cancelled") -> DataFrame:
    """Orders of one (normalised) status by normalised payment method, with shares."""
    wanted = F.lower(F.trim(F.regexp_replace(F.lit(status), r"(?U)\s+", " ")))
    df = (orders.where(normalize_label("order_status") == wanted)
          .groupBy(normalize_label("payment_method").alias("payment_method"))
          .agg(F.count(F.lit(1)).alias("orders")))
    return _total_share(df, "orders")


CANCELLED_PAYMENT_MIX_SQL = f"""
SELECT {N('payment_method')} AS payment_method, count(*) AS orders,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM shop_orders WHERE {N('order_status')} = 'cancelled' GROUP BY 1
"""


def installment_value(payments: DataFrame, plans=(1, 3, 6, 12)) -> DataFrame:
    """Mean payment by instalment count; ``best`` marks the highest mean among ``plans``."""
    df = payments.groupBy("installments").agg(
        F.count(F.lit(1)).alias("payments"), M.decimal_mean("payment_value").alias("mean_value"))
    in_plans = F.col("installments").isin(*plans)
    w = Window.orderBy(F.when(in_plans, 0).otherwise(1), F.col("mean_value").desc_nulls_last(),
                       F.col("installments").asc())
    return df.withColumn("best", (F.row_number().over(w) == 1) & in_plans & F.col("mean_value").isNotNull())


INSTALLMENT_VALUE_SQL = """
WITH a AS (SELECT installments, count(*) AS payments,
                  CAST(sum(payment_value) AS DOUBLE) / count(payment_value) AS mean_value
           FROM payments GROUP BY installments)
SELECT installments, payments, mean_value,
       (installments IN (1, 3, 6, 12) AND mean_value IS NOT NULL AND row_number() OVER (
          ORDER BY CASE WHEN installments IN (1, 3, 6, 12) THEN 0 ELSE 1 END, mean_value DESC NULLS LAST,
                   installments) = 1) AS best
FROM a
"""


def promo_usage(items: DataFrame) -> DataFrame:
    """Lines, lines with a promotion code and their percentage."""
    return (items.agg(F.count(F.lit(1)).alias("lines"), F.count("promo_id").alias("promo_lines"))
            .withColumn("promo_pct", M.pct("promo_lines", "lines")))


PROMO_USAGE_SQL = """
SELECT count(*) AS lines, count(promo_id) AS promo_lines,
       CASE WHEN count(*) > 0 THEN count(promo_id) * 100.0 / count(*) END AS promo_pct
FROM order_items
"""


# ---------------------------------------------------------------- catalogue

def segment_margin(products: DataFrame) -> DataFrame:
    """Unweighted mean margin ratio by normalised segment, highest first."""
    ratio = F.try_divide((F.col("price") - F.col("cogs")).cast("double"), F.col("price").cast("double"))
    df = (products.groupBy(normalize_label("segment").alias("segment"))
          .agg(F.avg(ratio).alias("mean_margin"), F.count(F.lit(1)).alias("products")))
    return df.withColumn("rank", _rank([F.col("mean_margin").desc_nulls_last(), F.col("segment").asc_nulls_last()]))


SEGMENT_MARGIN_SQL = f"""
SELECT segment, mean_margin, products,
       CAST(row_number() OVER (ORDER BY mean_margin DESC NULLS LAST, segment ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {N('segment')} AS segment,
             avg(CASE WHEN price <> 0 THEN CAST(price - cogs AS DOUBLE) / CAST(price AS DOUBLE) END) AS mean_margin,
             count(*) AS products
      FROM products GROUP BY 1)
"""


# ---------------------------------------------------------------- line revenue

def region_revenue(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Gross revenue, lines and share by region of the order's delivery zip (unknown zips left out)."""
    g = geography.select("zip", normalize_label("region").alias("region"))
    df = (lines.join(g, "zip", "inner")
          .groupBy("region").agg(F.sum("gross").alias("_rev"), F.count(F.lit(1)).alias("lines")))
    df = _total_share(df, "_rev")
    return df.select("region", M.as_double("_rev").alias("revenue"), "lines", "share_pct",
                     _rank([F.col("_rev").desc(), F.col("region").asc_nulls_last()]).alias("rank"))


REGION_REVENUE_SQL = f"""
WITH {LINES_CTE},
agg AS (SELECT {N('g.region')} AS region, sum(l.gross) AS rev, count(*) AS lines
        FROM lines l JOIN geography g ON l.zip = g.zip GROUP BY 1)
SELECT region, CAST(rev AS DOUBLE) AS revenue, lines,
       CAST(rev AS DOUBLE) * 100.0 / CAST(sum(rev) OVER () AS DOUBLE) AS share_pct,
       CAST(row_number() OVER (ORDER BY rev DESC, region ASC NULLS LAST) AS INTEGER) AS rank
FROM agg
"""


def region_monthly(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Revenue, orders, customers and order value by region of the delivery zip and month.

    ``share_pct`` is the region's share of the month's revenue over the known
    regions, so regional seasonality can be read apart from overall growth.
    Lines whose delivery zip is unknown are left out, as in ``region_revenue``.
    """
    g = geography.select("zip", normalize_label("region").alias("region"))
    df = (lines.join(g, "zip", "inner")
          .groupBy(month_start("order_date").alias("month"), "region")
          .agg(F.sum("gross").alias("_rev"), F.countDistinct("order_id").alias("orders"),
               F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines")))
    share = M.pct(F.col("_rev"), F.sum("_rev").over(Window.partitionBy("month")))
    return df.select("month", "region", M.as_double("_rev").alias("revenue"), "orders", "customers", "lines",
                     M.ratio("_rev", "orders").alias("avg_order_value"), share.alias("share_pct"))


REGION_MONTHLY_SQL = f"""
WITH {LINES_CTE},
agg AS (SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, {N('g.region')} AS region,
               sum(l.gross) AS rev, count(DISTINCT l.order_id) AS orders,
               count(DISTINCT l.customer_id) AS customers, count(*) AS lines
        FROM lines l JOIN geography g ON l.zip = g.zip GROUP BY 1, 2)
SELECT month, region, CAST(rev AS DOUBLE) AS revenue, orders, customers, lines,
       CAST(rev AS DOUBLE) / orders AS avg_order_value,
       CAST(rev AS DOUBLE) * 100.0 / CAST(sum(rev) OVER (PARTITION BY month) AS DOUBLE) AS share_pct
FROM agg
"""


def category_monthly(lines: DataFrame) -> DataFrame:
    """Revenue, units, margin and revenue per unit by month and normalised category."""
    df = (lines.groupBy(month_start("order_date").alias("month"), "category")
          .agg(F.sum("gross").alias("_rev"), F.sum("quantity").cast("bigint").alias("units"),
               F.sum(F.col("gross") - F.col("cost")).alias("_margin")))
    return df.select("month", "category", M.as_double("_rev").alias("revenue"), "units",
                     M.as_double("_margin").alias("margin"),
                     M.ratio("_rev", "units").alias("revenue_per_unit"))


CATEGORY_MONTHLY_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       CAST(sum(gross) AS DOUBLE) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(gross - cost) AS DOUBLE) AS margin,
       CASE WHEN sum(quantity) <> 0 THEN CAST(sum(gross) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END
         AS revenue_per_unit
FROM lines GROUP BY 1, 2
"""


def category_contribution(lines: DataFrame) -> DataFrame:
    """Which categories bring the revenue and the margin: totals, share and rank per category."""
    df = (lines.groupBy("category")
          .agg(F.sum("gross").alias("_rev"), F.sum("quantity").cast("bigint").alias("units"),
               F.sum(F.col("gross") - F.col("cost")).alias("_margin")))
    df = _total_share(df, "_rev")
    return df.select("category", M.as_double("_rev").alias("revenue"), "units",
                     M.as_double("_margin").alias("margin"), "share_pct",
                     _rank([F.col("_rev").desc(), F.col("category").asc_nulls_last()]).alias("rank"))


CATEGORY_CONTRIBUTION_SQL = f"""
WITH {LINES_CTE},
agg AS (SELECT category, sum(gross) AS rev, sum(quantity) AS units, sum(gross - cost) AS margin
        FROM lines GROUP BY category)
SELECT category, CAST(rev AS DOUBLE) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(margin AS DOUBLE) AS margin,
       CAST(rev AS DOUBLE) * 100.0 / CAST(sum(rev) OVER () AS DOUBLE) AS share_pct,
       CAST(row_number() OVER (ORDER BY rev DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM agg
"""


def channel_device(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and customers, units and ratios by order source and device."""
    df = (lines.groupBy("order_source", "device_type")
          .agg(F.sum("gross").alias("_rev"), F.countDistinct("order_id").alias("orders"),
               F.countDistinct("customer_id").alias("customers"),
               F.sum("quantity").cast("bigint").alias("units")))
    return df.select("order_source", "device_type", M.as_double("_rev").alias("revenue"), "orders",
                     "customers", "units", M.ratio("_rev", "orders").alias("avg_order_value"),
                     M.ratio("orders", "customers").alias("orders_per_customer"))


CHANNEL_DEVICE_SQL = f"""
WITH {LINES_CTE}
SELECT order_source, device_type, CAST(sum(gross) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(gross) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       CAST(count(DISTINCT order_id) AS DOUBLE) / count(DISTINCT customer_id) AS orders_per_customer
FROM lines GROUP BY 1, 2
"""


def channel_summary(channel_device_rows: DataFrame) -> DataFrame:
    """Sum the source-and-device rows up to source and recompute the ratios.

    Customers are the sum of per-device distinct counts, so a customer who
    used two devices counts twice (this is not a rollup).
    """
    df = (channel_device_rows.groupBy("order_source")
          .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
               F.sum("customers").alias("customers"), F.sum("units").alias("units")))
    return df.withColumns({"avg_order_value": M.ratio("revenue", "orders"),
                           "orders_per_customer": M.ratio("orders", "customers")})


CHANNEL_SUMMARY_SQL = f"""
WITH {LINES_CTE},
cd AS (SELECT order_source, device_type, sum(gross) AS rev, count(DISTINCT order_id) AS orders,
              count(DISTINCT customer_id) AS customers, sum(quantity) AS units
       FROM lines GROUP BY 1, 2)
SELECT order_source, CAST(sum(rev) AS DOUBLE) AS revenue, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(customers) AS BIGINT) AS customers, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(rev) AS DOUBLE) / sum(orders) AS avg_order_value,
       CAST(sum(orders) AS DOUBLE) / sum(customers) AS orders_per_customer
FROM cd GROUP BY 1
"""


def sales_monthly(lines: DataFrame) -> DataFrame:
    """Revenue, cost of goods and gross profit per calendar month (months with lines only)."""
    df = (lines.groupBy(month_start("order_date").alias("month"))
          .agg(F.sum("gross").alias("_rev"), F.sum("cost").alias("_cogs")))
    return df.select("month", M.as_double("_rev").alias("revenue"), M.as_double("_cogs").alias("cogs"),
                     M.as_double(F.col("_rev") - F.col("_cogs")).alias("gross_profit"))


SALES_MONTHLY_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(gross) AS DOUBLE) AS revenue,
       CAST(sum(cost) AS DOUBLE) AS cogs, CAST(sum(gross) - sum(cost) AS DOUBLE) AS gross_profit
FROM lines GROUP BY 1
"""


def portfolio_quadrants(items: DataFrame, products: DataFrame) -> DataFrame:
    """Place each (segment, category) pair in a revenue / margin quadrant split at the medians.

    Lines are order lines inner-joined to products; margin is the line-weighted
    mean of the product margin ratio.  High means at or above the median over
    pairs: both high 'Cash Cow', margin only 'Question Mark', revenue only
    'Star', neither 'Dog'.
    """
    p = products.select("product_id", normalize_label("segment").alias("segment"),
                        normalize_label("category").alias("category"),
                        F.try_divide((F.col("price") - F.col("cogs")).cast("double"),
                                     F.col("price").cast("double")).alias("_ratio"))
    df = (items.join(p, "product_id", "inner")
          .groupBy("segment", "category")
          .agg(F.sum(M.net()).alias("_net"), F.avg("_ratio").alias("margin"),
               F.count(F.lit(1)).alias("lines")))
    df = df.withColumns({"_rev_med": F.median(F.col("_net").cast("double")).over(_all()),
                         "_mar_med": F.median("margin").over(_all())})
    hi_rev = F.col("_net").cast("double") >= F.col("_rev_med")
    hi_mar = F.col("margin") >= F.col("_mar_med")
    quadrant = (F.when(hi_rev & hi_mar, "Cash Cow").when(hi_mar, "Question Mark")
                .when(hi_rev, "Star").otherwise("Dog"))
    df = df.withColumn("quadrant", quadrant)
    df = df.withColumn("quadrant_pairs", F.count(F.lit(1)).over(Window.partitionBy("quadrant")))
    return df.select("segment", "category", M.as_double("_net").alias("net_revenue"), "margin", "lines",
                     "quadrant", "quadrant_pairs")


PORTFOLIO_QUADRANTS_SQL = f"""
WITH pairs AS (
  SELECT {N('p.segment')} AS segment, {N('p.category')} AS category,
         sum(i.quantity * i.unit_price - coalesce(i.discount_amount, 0)) AS net,
         avg(CASE WHEN p.price <> 0 THEN CAST(p.price - p.cogs AS DOUBLE) / CAST(p.price AS DOUBLE) END) AS margin,
         count(*) AS lines
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2),
med AS (SELECT quantile_cont(CAST(net AS DOUBLE), 0.5) AS rm, quantile_cont(margin, 0.5) AS mm FROM pairs),
q AS (SELECT pairs.*, CASE WHEN CAST(net AS DOUBLE) >= rm AND margin >= mm THEN 'Cash Cow'
                           WHEN margin >= mm THEN 'Question Mark'
                           WHEN CAST(net AS DOUBLE) >= rm THEN 'Star' ELSE 'Dog' END AS quadrant
      FROM pairs, med)
SELECT segment, category, CAST(net AS DOUBLE) AS net_revenue, margin, lines, quadrant,
       count(*) OVER (PARTITION BY quadrant) AS quadrant_pairs
FROM q
"""


def top_k_per_group(quadrants: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` pairs by net revenue within each quadrant (ties by segment, then category)."""
    w = Window.partitionBy("quadrant").orderBy(F.col("net_revenue").desc(), F.col("segment").asc_nulls_last(),
                                               F.col("category").asc_nulls_last())
    return (quadrants.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("quadrant", "rank", "segment", "category", "net_revenue"))


TOP_K_PER_GROUP_SQL = PORTFOLIO_QUADRANTS_SQL.replace(
    "SELECT segment, category, CAST(net AS DOUBLE) AS net_revenue, margin, lines, quadrant,\n"
    "       count(*) OVER (PARTITION BY quadrant) AS quadrant_pairs\nFROM q",
    "SELECT quadrant, CAST(rk AS INTEGER) AS rank, segment, category, net_revenue FROM (\n"
    "  SELECT quadrant, segment, category, CAST(net AS DOUBLE) AS net_revenue, row_number() OVER (\n"
    "    PARTITION BY quadrant ORDER BY net DESC, segment ASC NULLS LAST, category ASC NULLS LAST) AS rk\n"
    "  FROM q) WHERE rk <= 5")


def peak_trough(monthly: DataFrame, measure: str = "revenue") -> DataFrame:
    """The months with the highest ('peak') and lowest ('trough') value; ties go to the earlier month."""
    peak = monthly.withColumn("_r", _rank([F.col(measure).desc(), F.col("month").asc()])).where("_r = 1")
    trough = monthly.withColumn("_r", _rank([F.col(measure).asc(), F.col("month").asc()])).where("_r = 1")
    return (peak.select(F.lit("peak").alias("kind"), "month", measure)
            .unionByName(trough.select(F.lit("trough").alias("kind"), "month", measure)))


PEAK_TROUGH_SQL = f"""
WITH {LINES_CTE},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(gross) AS DOUBLE) AS revenue,
             sum(gross) AS rev FROM lines GROUP BY 1)
SELECT 'peak' AS kind, month, revenue FROM (SELECT *, row_number() OVER (ORDER BY rev DESC, month) AS r FROM m) WHERE r = 1
UNION ALL
SELECT 'trough' AS kind, month, revenue FROM (SELECT *, row_number() OVER (ORDER BY rev ASC, month) AS r FROM m) WHERE r = 1
"""


def top_k_share(contribution: DataFrame, k: int = 3) -> DataFrame:
    """Combined revenue share of the ``k`` largest categories, with their names in rank order."""
    w = Window.orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last())
    df = contribution.withColumn("_r", F.row_number().over(w))
    agg = df.agg(
        F.sort_array(F.collect_list(F.when(F.col("_r") <= k, F.struct("_r", "category")))).alias("_top"),
        F.sum(F.when(F.col("_r") <= k, F.col("revenue"))).alias("_top_rev"),
        F.sum("revenue").alias("_total"))
    return agg.select(F.transform("_top", lambda s: s["category"]).alias("categories"),
                      M.pct("_top_rev", "_total").alias("share_pct"))


TOP_K_SHARE_SQL = f"""
WITH {LINES_CTE},
c AS (SELECT category, sum(gross) AS rev FROM lines GROUP BY category),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC, category ASC NULLS LAST) AS rk FROM c)
SELECT list(category ORDER BY rk) FILTER (WHERE rk <= 3) AS categories,
       CAST(sum(rev) FILTER (WHERE rk <= 3) AS DOUBLE) * 100.0 / CAST(sum(rev) AS DOUBLE) AS share_pct
FROM r
"""


# ---------------------------------------------------------------- returns

def _product_lines_and_returns(items: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product: order lines, return records, returned quantity and refunds (partial aggregates)."""
    li = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    re = returns.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("returns"), F.sum("return_quantity").alias("return_qty"),
        F.sum("refund_amount").alias("refund"))
    return li.join(re, "product_id", "full")


def return_rate_by_size(items, returns, products, sizes=("s", "m", "l", "xl")) -> DataFrame:
    """Return records over order lines for the listed sizes; always one row per size."""
    per_product = _product_lines_and_returns(items, returns)
    p = products.select("product_id", normalize_label("size").alias("size"))
    agg = (per_product.join(p, "product_id", "inner").groupBy("size")
           .agg(F.sum("lines").alias("lines"), F.sum("returns").alias("returns")))
    spark = items.sparkSession
    wanted = spark.createDataFrame([(s,) for s in sizes], "size string")
    df = wanted.join(agg, "size", "left").select(
        "size", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"))
    return df.withColumn("return_rate", F.when(F.col("lines") > 0, F.col("returns") / F.col("lines")))


RETURN_RATE_BY_SIZE_SQL = f"""
WITH p AS (SELECT product_id, {N('size')} AS size FROM products),
li AS (SELECT p.size, count(*) AS lines FROM order_items i JOIN p ON i.product_id = p.product_id GROUP BY 1),
re AS (SELECT p.size, count(*) AS returns FROM returns r JOIN p ON r.product_id = p.product_id GROUP BY 1),
s AS (SELECT unnest(['s', 'm', 'l', 'xl']) AS size)
SELECT s.size, CAST(coalesce(li.lines, 0) AS BIGINT) AS lines, CAST(coalesce(re.returns, 0) AS BIGINT) AS returns,
       CASE WHEN coalesce(li.lines, 0) > 0 THEN CAST(coalesce(re.returns, 0) AS DOUBLE) / li.lines END AS return_rate
FROM s LEFT JOIN li ON s.size = li.size LEFT JOIN re ON s.size = re.size
"""


def return_rate_by_group(items, returns, products) -> DataFrame:
    """Lines, return records, quantity, refunds and return rate by category, segment and size.

    Returns of products that were never sold are left out.
    """
    per_product = _product_lines_and_returns(items, returns).where("lines is not null")
    p = products.select("product_id", normalize_label("category").alias("category"),
                        normalize_label("segment").alias("segment"), normalize_label("size").alias("size"))
    df = (per_product.join(p, "product_id", "inner").groupBy("category", "segment", "size")
          .agg(F.sum("lines").alias("lines"), F.sum("returns").alias("returns"),
               F.sum("return_qty").alias("return_qty"), F.sum("refund").alias("refund"))
          .where(F.col("lines") > 0))
    return df.select("category", "segment", "size", F.col("lines").cast("bigint").alias("lines"),
                     F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
                     F.coalesce("return_qty", F.lit(0)).cast("bigint").alias("return_qty"),
                     F.coalesce(F.col("refund").cast("double"), F.lit(0.0)).alias("refund"),
                     (F.coalesce("returns", F.lit(0)) / F.col("lines")).alias("return_rate"))


RETURN_RATE_BY_GROUP_SQL = f"""
WITH p AS (SELECT product_id, {N('category')} AS category, {N('segment')} AS segment, {N('size')} AS size FROM products),
li AS (SELECT p.category, p.segment, p.size, count(*) AS lines
       FROM order_items i JOIN p ON i.product_id = p.product_id GROUP BY 1, 2, 3),
re AS (SELECT p.category, p.segment, p.size, count(*) AS returns, sum(return_quantity) AS qty,
              sum(refund_amount) AS refund
       FROM returns r JOIN p ON r.product_id = p.product_id
       WHERE r.product_id IN (SELECT product_id FROM order_items) GROUP BY 1, 2, 3)
SELECT li.category, li.segment, li.size, CAST(li.lines AS BIGINT) AS lines,
       CAST(coalesce(re.returns, 0) AS BIGINT) AS returns, CAST(coalesce(re.qty, 0) AS BIGINT) AS return_qty,
       coalesce(CAST(re.refund AS DOUBLE), 0.0) AS refund,
       CAST(coalesce(re.returns, 0) AS DOUBLE) / li.lines AS return_rate
FROM li LEFT JOIN re ON li.category IS NOT DISTINCT FROM re.category
 AND li.segment IS NOT DISTINCT FROM re.segment AND li.size IS NOT DISTINCT FROM re.size
"""


def top_return_groups(items, returns, products, k: int = 12, min_lines: int = 1000) -> DataFrame:
    """Highest return rates among category / size groups with at least ``min_lines`` lines."""
    per_product = _product_lines_and_returns(items, returns)
    p = products.select("product_id", normalize_label("category").alias("category"),
                        normalize_label("size").alias("size"))
    df = (per_product.join(p, "product_id", "inner").groupBy("category", "size")
          .agg(F.sum("lines").alias("lines"), F.sum("returns").alias("returns"))
          .where(F.col("lines") >= min_lines)
          .select(F.concat(F.col("category"), F.lit(" / "), F.col("size")).alias("label"),
                  F.col("lines").cast("bigint").alias("lines"),
                  F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"))
          .withColumn("return_rate", F.col("returns") / F.col("lines")))
    df = df.withColumn("rank", _rank([F.col("return_rate").desc(), F.col("label").asc_nulls_last()]))
    return df.where(F.col("rank") <= k).select("rank", "label", "lines", "returns", "return_rate")


TOP_RETURN_GROUPS_SQL = f"""
WITH p AS (SELECT product_id, {N('category')} AS category, {N('size')} AS size FROM products),
li AS (SELECT p.category, p.size, count(*) AS lines FROM order_items i JOIN p ON i.product_id = p.product_id GROUP BY 1, 2),
re AS (SELECT p.category, p.size, count(*) AS returns FROM returns r JOIN p ON r.product_id = p.product_id GROUP BY 1, 2),
g AS (SELECT li.category || ' / ' || li.size AS label, CAST(li.lines AS BIGINT) AS lines,
             CAST(coalesce(re.returns, 0) AS BIGINT) AS returns,
             CAST(coalesce(re.returns, 0) AS DOUBLE) / li.lines AS return_rate
      FROM li LEFT JOIN re ON li.category IS NOT DISTINCT FROM re.category AND li.size IS NOT DISTINCT FROM re.size
      WHERE li.lines >= 1000),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY return_rate DESC, label ASC NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT rank, label, lines, returns, return_rate FROM r WHERE rank <= 12
"""


def category_return_reasons(returns: DataFrame, products: DataFrame, category: str = "streetwear") -> DataFrame:
    """Return records by normalised reason within one category (parameter normalised too)."""
    wanted = normalize_label(F.lit(category))
    p = products.select("product_id", normalize_label("category").alias("_cat")).where(F.col("_cat") == wanted)
    df = (returns.join(p, "product_id", "inner")
          .groupBy(normalize_label("return_reason").alias("return_reason"))
          .agg(F.count(F.lit(1)).alias("returns")))
    return _total_share(df, "returns")


CATEGORY_RETURN_REASONS_SQL = f"""
SELECT {N('r.return_reason')} AS return_reason, count(*) AS returns,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM returns r JOIN products p ON r.product_id = p.product_id
WHERE {N('p.category')} = 'streetwear' GROUP BY 1
"""


def return_reason_share(returns: DataFrame) -> DataFrame:
    """Return records and share of all returns by normalised reason, ranked."""
    df = (returns.groupBy(normalize_label("return_reason").alias("return_reason"))
          .agg(F.count(F.lit(1)).alias("returns")))
    df = _total_share(df, "returns")
    return df.withColumn("rank", _rank([F.col("returns").desc(), F.col("return_reason").asc_nulls_last()]))


RETURN_REASON_SHARE_SQL = f"""
SELECT return_reason, returns, returns * 100.0 / sum(returns) OVER () AS share_pct,
       CAST(row_number() OVER (ORDER BY returns DESC, return_reason ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {N('return_reason')} AS return_reason, count(*) AS returns FROM returns GROUP BY 1)
"""


# ---------------------------------------------------------------- delivery

def shipping_experience(reviews: DataFrame, returns: DataFrame, shipments: DataFrame) -> DataFrame:
    """Reviews, rating, median delay, returns and refunds per delivery-delay band.

    Bands with no review are absent; shipments without a delivery date have no band.
    """
    from shopcast.functions.buckets import delay_bucket
    s = (delay_days(shipments).where(F.col("delay_days").isNotNull())
         .select("order_id", "delay_days", delay_bucket("delay_days").alias("delay_bucket")))
    rv = (reviews.select("order_id", "rating").join(s, "order_id", "inner").groupBy("delay_bucket")
          .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
               F.median(F.col("delay_days").cast("double")).alias("median_delay")))
    rt = (returns.select("order_id", "refund_amount").join(s, "order_id", "inner").groupBy("delay_bucket")
          .agg(F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").alias("_refund")))
    df = rv.join(rt, "delay_bucket", "left")
    return df.select("delay_bucket", "reviews", "mean_rating", "median_delay",
                     F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
                     F.coalesce(F.col("_refund").cast("double"), F.lit(0.0)).alias("refund"))


_SQL_BAND = """CASE WHEN d <= 2 THEN '0-2 days' WHEN d <= 5 THEN '3-5 days' WHEN d <= 10 THEN '6-10 days' ELSE '10+ days' END"""

SHIPPING_EXPERIENCE_SQL = f"""
WITH s AS (SELECT order_id, d, {_SQL_BAND} AS delay_bucket
           FROM (SELECT order_id, CAST(delivery_date - ship_date AS INTEGER) AS d FROM shipments) WHERE d IS NOT NULL),
rv AS (SELECT s.delay_bucket, count(*) AS reviews, avg(r.rating) AS mean_rating,
              quantile_cont(CAST(s.d AS DOUBLE), 0.5) AS median_delay
       FROM reviews r JOIN s ON r.order_id = s.order_id GROUP BY 1),
rt AS (SELECT s.delay_bucket, count(*) AS returns, sum(r.refund_amount) AS refund
       FROM returns r JOIN s ON r.order_id = s.order_id GROUP BY 1)
SELECT rv.delay_bucket, rv.reviews, rv.mean_rating, rv.median_delay,
       CAST(coalesce(rt.returns, 0) AS BIGINT) AS returns, coalesce(CAST(rt.refund AS DOUBLE), 0.0) AS refund
FROM rv LEFT JOIN rt ON rv.delay_bucket = rt.delay_bucket
"""


# ---------------------------------------------------------------- web traffic

def _weighted(value: str, weight: str) -> F.Column:
    """sum(value x weight) / sum(weight) over rows where value is not null; null with no weight."""
    return F.try_divide(F.sum(F.col(value) * F.col(weight)),
                        F.sum(F.when(F.col(value).isNotNull(), F.col(weight))).cast("double"))


def source_bounce(traffic: DataFrame) -> DataFrame:
    """Unweighted mean bounce rate by normalised source, lowest first."""
    df = (traffic.groupBy(normalize_label("traffic_source").alias("traffic_source"))
          .agg(F.avg("bounce_rate").alias("mean_bounce"), F.count(F.lit(1)).alias("days")))
    return df.withColumn("rank", _rank([F.col("mean_bounce").asc_nulls_last(),
                                        F.col("traffic_source").asc_nulls_last()]))


SOURCE_BOUNCE_SQL = f"""
SELECT traffic_source, mean_bounce, days,
       CAST(row_number() OVER (ORDER BY mean_bounce ASC NULLS LAST, traffic_source ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {N('traffic_source')} AS traffic_source, avg(bounce_rate) AS mean_bounce, count(*) AS days
      FROM web_traffic GROUP BY 1)
"""


def traffic_quality(traffic: DataFrame) -> DataFrame:
    """Sessions and session-weighted bounce rate and visit duration by normalised source."""
    return (traffic.groupBy(normalize_label("traffic_source").alias("traffic_source"))
            .agg(F.sum("sessions").alias("sessions"),
                 _weighted("bounce_rate", "sessions").alias("bounce_rate"),
                 _weighted("avg_session_duration_sec", "sessions").alias("avg_duration")))


TRAFFIC_QUALITY_SQL = f"""
SELECT {N('traffic_source')} AS traffic_source, CAST(sum(sessions) AS BIGINT) AS sessions,
       sum(bounce_rate * sessions) / nullif(CAST(sum(CASE WHEN bounce_rate IS NOT NULL THEN sessions END) AS DOUBLE), 0) AS bounce_rate,
       sum(avg_session_duration_sec * sessions) / nullif(CAST(sum(CASE WHEN avg_session_duration_sec IS NOT NULL THEN sessions END) AS DOUBLE), 0) AS avg_duration
FROM web_traffic GROUP BY 1
"""


# ---------------------------------------------------------------- inventory

def _inventory_month(inventory: DataFrame) -> DataFrame:
    return inventory.withColumns({"month": month_start("snapshot_date"),
                                  "category": normalize_label("category"),
                                  "segment": normalize_label("segment")})


INVENTORY_MEASURES = (
    ("stock_on_hand", "sum", "stock_on_hand"), ("units_received", "sum", "units_received"),
    ("units_sold", "sum", "units_sold"), ("stockout_days", "sum", "stockout_days"),
    ("days_of_supply", "avg", "days_of_supply"), ("fill_rate", "avg", "fill_rate"),
    ("stockout_rate", "avg", "stockout_flag"), ("overstock_rate", "avg", "overstock_flag"),
    ("reorder_rate", "avg", "reorder_flag"), ("sell_through_rate", "avg", "sell_through_rate"),
)


def inventory_measures() -> list[F.Column]:
    """The ten monthly inventory measures: four sums and six means (nulls skipped)."""
    out = []
    for name, fn, src in INVENTORY_MEASURES:
        out.append(F.sum(src).cast("bigint").alias(name) if fn == "sum" else F.avg(src).alias(name))
    return out


def inventory_segment_monthly(inventory: DataFrame) -> DataFrame:
    """The ten inventory measures by snapshot month, normalised category and segment."""
    return _inventory_month(inventory).groupBy("month", "category", "segment").agg(*inventory_measures())


INVENTORY_SEGMENT_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, {N('category')} AS category,
       {N('segment')} AS segment,
       CAST(sum(stock_on_hand) AS BIGINT) AS stock_on_hand, CAST(sum(units_received) AS BIGINT) AS units_received,
       CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(stockout_days) AS BIGINT) AS stockout_days,
       avg(days_of_supply) AS days_of_supply, avg(fill_rate) AS fill_rate, avg(stockout_flag) AS stockout_rate,
       avg(overstock_flag) AS overstock_rate, avg(reorder_flag) AS reorder_rate,
       avg(sell_through_rate) AS sell_through_rate
FROM inventory GROUP BY 1, 2, 3
"""


def lost_sales(inventory: DataFrame, category_monthly_rows: DataFrame) -> DataFrame:
    """Estimate sales lost to stockouts by category and month.

    proxy = stockout days x units sold / 30 x revenue per unit; a missing unit
    revenue takes the median over all joined rows.  The proxy multiplies two
    category-level sums, so it is a ranking score rather than money.
    """
    inv = (_inventory_month(inventory).groupBy("category", "month")
           .agg(F.sum("stockout_days").cast("bigint").alias("stockout_days"),
                F.sum("units_sold").cast("bigint").alias("units_sold"),
                F.sum("overstock_flag").cast("bigint").alias("overstock_months"),
                F.avg("fill_rate").alias("fill_rate"), F.avg("sell_through_rate").alias("sell_through")))
    rpu = category_monthly_rows.select("category", "month", F.col("revenue_per_unit").alias("_rpu"))
    df = inv.join(rpu, (inv.category.eqNullSafe(rpu.category)) & (inv.month == rpu.month), "left") \
        .select(inv["*"], rpu["_rpu"])
    df = df.withColumn("revenue_per_unit", F.coalesce("_rpu", F.median("_rpu").over(_all())))
    return df.select("category", "month", "stockout_days", "units_sold", "overstock_months", "fill_rate",
                     "sell_through", "revenue_per_unit",
                     (F.col("stockout_days") * F.col("units_sold") / F.lit(30.0) * F.col("revenue_per_unit"))
                     .alias("lost_sales_proxy"))


LOST_SALES_SQL = f"""
WITH {LINES_CTE},
cm AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
              CASE WHEN sum(quantity) <> 0 THEN CAST(sum(gross) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END AS rpu
       FROM lines GROUP BY 1, 2),
inv AS (SELECT {N('category')} AS category, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
               CAST(sum(stockout_days) AS BIGINT) AS stockout_days, CAST(sum(units_sold) AS BIGINT) AS units_sold,
               CAST(sum(overstock_flag) AS BIGINT) AS overstock_months, avg(fill_rate) AS fill_rate,
               avg(sell_through_rate) AS sell_through
        FROM inventory GROUP BY 1, 2),
j AS (SELECT inv.*, cm.rpu FROM inv LEFT JOIN cm ON inv.category IS NOT DISTINCT FROM cm.category AND inv.month = cm.month),
m AS (SELECT quantile_cont(rpu, 0.5) AS med FROM j)
SELECT category, month, stockout_days, units_sold, overstock_months, fill_rate, sell_through,
       coalesce(rpu, med) AS revenue_per_unit,
       stockout_days * units_sold / 30.0 * coalesce(rpu, med) AS lost_sales_proxy
FROM j, m
"""


def sku_inventory_risk(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Stockout loss and overstock per product, ranked within its category.

    Inventory rows as given (category and segment normalised).  Per product:
    snapshot rows, units sold, stockout days and overstock months summed, mean
    sell-through, and revenue per unit from all of its order lines (gross /
    quantity, null without units).  lost_sales_proxy sums stockout days x
    units sold / 30 x revenue per unit over the product's snapshot rows.
    Ranks run within the category (descending, nulls last, ties by product id),
    so the SKUs to restock and those to clear can be read side by side.
    """
    rpu = (lines.groupBy("product_id").agg(F.sum("gross").alias("_g"), F.sum("quantity").alias("_q"))
           .select("product_id", M.ratio("_g", "_q").alias("revenue_per_unit")))
    inv = _inventory_month(inventory).join(rpu, "product_id", "left")
    proxy = F.col("stockout_days") * F.col("units_sold") / F.lit(30.0) * F.col("revenue_per_unit")
    df = inv.groupBy("product_id", "category", "segment").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("stockout_days").cast("bigint").alias("stockout_days"),
        F.sum("overstock_flag").cast("bigint").alias("overstock_months"),
        F.avg("sell_through_rate").alias("sell_through"), F.first("revenue_per_unit").alias("revenue_per_unit"),
        F.sum(proxy).alias("lost_sales_proxy"))
    by_cat = Window.partitionBy("category")
    return df.withColumns({
        "proxy_rank": F.row_number().over(by_cat.orderBy(F.col("lost_sales_proxy").desc_nulls_last(),
                                                         F.col("product_id"))),
        "overstock_rank": F.row_number().over(by_cat.orderBy(F.col("overstock_months").desc_nulls_last(),
                                                             F.col("product_id")))})


SKU_INVENTORY_RISK_SQL = f"""
WITH {LINES_CTE},
r AS (SELECT product_id, CASE WHEN sum(quantity) <> 0
                              THEN CAST(sum(gross) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END AS rpu
      FROM lines GROUP BY 1),
a AS (SELECT i.product_id, {N('i.category')} AS category, {N('i.segment')} AS segment, count(*) AS snapshots,
             CAST(sum(i.units_sold) AS BIGINT) AS units_sold, CAST(sum(i.stockout_days) AS BIGINT) AS stockout_days,
             CAST(sum(i.overstock_flag) AS BIGINT) AS overstock_months, avg(i.sell_through_rate) AS sell_through,
             any_value(r.rpu) AS revenue_per_unit,
             sum(i.stockout_days * i.units_sold / 30.0 * r.rpu) AS lost_sales_proxy
      FROM inventory i LEFT JOIN r ON i.product_id = r.product_id GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY lost_sales_proxy DESC NULLS LAST, product_id)
               AS INTEGER) AS proxy_rank,
       CAST(row_number() OVER (PARTITION BY category ORDER BY overstock_months DESC NULLS LAST, product_id)
            AS INTEGER) AS overstock_rank
FROM a
"""


def inventory_category_summary(lost: DataFrame) -> DataFrame:
    """Rank categories by estimated stockout loss and by overstock months."""
    df = lost.groupBy("category").agg(
        F.sum("stockout_days").cast("bigint").alias("stockout_days"),
        F.sum("lost_sales_proxy").alias("lost_sales_proxy"),
        F.sum("overstock_months").cast("bigint").alias("overstock_months"),
        F.avg("fill_rate").alias("fill_rate"), F.avg("sell_through").alias("sell_through"))
    return df.withColumns({
        "proxy_rank": _rank([F.col("lost_sales_proxy").desc_nulls_last(), F.col("category").asc_nulls_last()]),
        "overstock_rank": _rank([F.col("overstock_months").desc_nulls_last(), F.col("category").asc_nulls_last()]),
    })


INVENTORY_CATEGORY_SUMMARY_SQL = LOST_SALES_SQL.replace(
    "SELECT category, month, stockout_days, units_sold, overstock_months, fill_rate, sell_through,\n"
    "       coalesce(rpu, med) AS revenue_per_unit,\n"
    "       stockout_days * units_sold / 30.0 * coalesce(rpu, med) AS lost_sales_proxy\nFROM j, m",
    "SELECT category, CAST(sum(stockout_days) AS BIGINT) AS stockout_days,\n"
    "       sum(stockout_days * units_sold / 30.0 * coalesce(rpu, med)) AS lost_sales_proxy,\n"
    "       CAST(sum(overstock_months) AS BIGINT) AS overstock_months, avg(fill_rate) AS fill_rate,\n"
    "       avg(sell_through) AS sell_through,\n"
    "       CAST(row_number() OVER (ORDER BY sum(stockout_days * units_sold / 30.0 * coalesce(rpu, med)) DESC NULLS LAST,"
    " category ASC NULLS LAST) AS INTEGER) AS proxy_rank,\n"
    "       CAST(row_number() OVER (ORDER BY sum(overstock_months) DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER)"
    " AS overstock_rank\nFROM j, m GROUP BY category")


def sku_sell_through_monthly(inventory: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and month: inventory snapshots next to the units on order lines.

    Lines without an order are left out; products missing from the catalogue
    stay.  Months without a snapshot have null inventory measures and gap.  Both
    sides are summed to months before they meet.
    """
    keys = ["product_id", "month"]
    stock = inventory.groupBy("product_id", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("units_sold").alias("units_sold"),
        F.sum("stockout_days").alias("stockout_days"), F.avg("sell_through_rate").alias("sell_through"))
    sold = (items.select("order_id", "product_id", "quantity").join(orders.select("order_id", "order_date"), "order_id")
            .groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("line_units")))
    return stock.join(sold, keys, "full").select(
        *keys, F.coalesce("snapshots", F.lit(0)).alias("snapshots"), "units_sold", "stockout_days", "sell_through",
        F.coalesce("line_units", F.lit(0)).alias("line_units"),
        (F.col("units_sold") - F.coalesce("line_units", F.lit(0))).alias("unit_gap"))


SKU_SELL_THROUGH_MONTHLY_SQL = """
WITH s AS (SELECT product_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, count(*) AS snapshots,
                  CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(stockout_days) AS BIGINT) AS stockout_days,
                  avg(sell_through_rate) AS sell_through
           FROM inventory GROUP BY 1, 2),
l AS (SELECT i.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, CAST(sum(i.quantity) AS BIGINT) AS n
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1, 2)
SELECT coalesce(s.product_id, l.product_id) AS product_id, coalesce(s.month, l.month) AS month,
       coalesce(snapshots, 0) AS snapshots, units_sold, stockout_days, sell_through, coalesce(n, 0) AS line_units,
       units_sold - coalesce(n, 0) AS unit_gap
FROM s FULL JOIN l ON s.product_id = l.product_id AND s.month = l.month
"""
