"""Customer analytics: RFM scores and segments, sign-up cohorts and retention.

RFM quintiles follow the usual quantile-cut rule: edges are exact quantiles
with linear interpolation and bins are right-closed, so no per-customer
window ever runs without a partition key (see ``ranking``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions import measures as M
from shopcast.functions.labels import normalize_label, sql_normalize
from shopcast.operators.ranking import exact_quantiles, global_rank
from shopcast.session import materialize

AS_OF = dt.date(2022, 12, 31)
QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)


def rfm_base(lines: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per buyer over lines dated <= as_of: recency (days), frequency (distinct orders), monetary (net)."""
    df = lines.where(F.col("order_date") <= F.lit(as_of))
    return (df.groupBy("customer_id")
            .agg(F.datediff(F.lit(as_of), F.max("order_date")).alias("recency"),
                 F.countDistinct("order_id").alias("frequency"), F.sum("net").alias("_m"))
            .select("customer_id", "recency", "frequency", M.as_double("_m").alias("monetary")))


def _value_bin(col: str, edges: list) -> F.Column:
    """1 + number of inner edges strictly below the value (right-closed quantile bins)."""
    score = F.lit(1)
    for e in edges:
        if e is not None:
            score = score + F.when(F.col(col) > F.lit(e), 1).otherwise(0)
    return score


def rfm_scores(base: DataFrame, bins: int = 5) -> DataFrame:
    """Quintile scores: r on recency reversed (5 = most recent), m on monetary, f on frequency rank.

    The frequency rank breaks ties by customer id.  For ranks 1..n the bin is
    ceil(5 (rank - 1) / (n - 1)) clamped to 1..5, the closed form of cutting
    evenly spaced rank quantiles.
    """
    qs = [k / bins for k in range(1, bins)]
    base = materialize(base, "rfm-base")
    # Recency is a day count bounded by the calendar, so Spark's exact
    # percentile (one counter per distinct value) needs no global sort.
    r_edges = base.agg(F.percentile(F.col("recency").cast("double"), F.array(*[F.lit(q) for q in qs]))
                       .alias("q")).collect()[0]["q"] or [None] * len(qs)
    m_edges = exact_quantiles(base, "monetary", qs, ("customer_id",))
    ranked = global_rank(base, ["frequency", "customer_id"], "_frank")
    n = ranked.count()
    if n > 1:
        f_score = F.least(F.lit(bins), F.greatest(F.lit(1), F.floor(
            (F.lit(bins) * (F.col("_frank") - 1) + F.lit(n - 2)) / F.lit(n - 1)).cast("int")))
    else:
        f_score = F.lit(1)
    return ranked.select("customer_id", "recency", "frequency", "monetary",
                         (F.lit(bins + 1) - _value_bin("recency", r_edges)).cast("int").alias("r"),
                         f_score.cast("int").alias("f"),
                         _value_bin("monetary", m_edges).cast("int").alias("m"))


def rfm_segment(r="r", f="f") -> F.Column:
    """First match wins; monetary is not used.  R<2 and F>=4 falls under 'At Risk'."""
    rc, fc = F.col(r), F.col(f)
    return (F.when((rc >= 4) & (fc >= 4), "Champions").when((rc >= 3) & (fc >= 3), "Loyal")
            .when((rc >= 4) & (fc < 3), "Recent").when((rc < 3) & (fc >= 3), "At Risk")
            .when((rc < 2) & (fc < 2), "Lost").otherwise("Potential"))


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn("segment", rfm_segment())


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Customers, mean R, F and M, total M and revenue share per segment."""
    df = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("recency").alias("mean_r"),
        F.avg("frequency").alias("mean_f"), F.avg("monetary").alias("mean_m"),
        F.sum("monetary").alias("total_m"))
    return df.withColumn("revenue_pct", F.try_divide(F.col("total_m") * 100.0,
                                                      F.sum("total_m").over(Window.partitionBy())))


RFM_SEGMENTATION_SQL = """
WITH b AS (
  SELECT o.customer_id, CAST(DATE '2022-12-31' - max(o.order_date) AS INTEGER) AS recency,
         count(DISTINCT o.order_id) AS frequency,
         CAST(sum(i.quantity * i.unit_price - coalesce(i.discount_amount, 0)) AS DOUBLE) AS monetary
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_date <= DATE '2022-12-31' GROUP BY o.customer_id),
e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me,
             count(*) AS n FROM b),
s AS (
  SELECT b.*, 6 - (1 + (recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT) AS r,
         CASE WHEN n > 1 THEN least(5, greatest(1, (5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) + n - 2) // (n - 1)))
              ELSE 1 END AS f,
         1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT AS m
  FROM b, e)
SELECT customer_id, recency, frequency, monetary, CAST(r AS INTEGER) AS r, CAST(f AS INTEGER) AS f,
       CAST(m AS INTEGER) AS m,
       CASE WHEN r >= 4 AND f >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 3 THEN 'Loyal'
            WHEN r >= 4 AND f < 3 THEN 'Recent' WHEN r < 3 AND f >= 3 THEN 'At Risk'
            WHEN r < 2 AND f < 2 THEN 'Lost' ELSE 'Potential' END AS segment
FROM s
"""

RFM_SUMMARY_SQL = f"""
WITH seg AS ({RFM_SEGMENTATION_SQL})
SELECT segment, count(*) AS customers, avg(recency) AS mean_r, avg(frequency) AS mean_f, avg(monetary) AS mean_m,
       sum(monetary) AS total_m, sum(monetary) * 100.0 / sum(sum(monetary)) OVER () AS revenue_pct
FROM seg GROUP BY segment
"""


def cohort_retention(items: DataFrame, orders: DataFrame, customers: DataFrame, max_age: int = 6) -> DataFrame:
    """Share of each sign-up year's customers who bought in each calendar year 0..max_age years on.

    Only orders with at least one line count; cells without buyers are absent.
    Distinct buyers per cell are counted after a (customer, year) partial
    aggregate, so a heavy buyer adds one row per year.
    """
    with_lines = orders.join(items.select("order_id"), "order_id", "left_semi")
    buyer_years = with_lines.select("customer_id", F.year("order_date").alias("_year")).distinct()
    c = (customers.where(F.col("signup_date").isNotNull())
         .select("customer_id", F.year("signup_date").alias("cohort_year")))
    sizes = c.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (buyer_years.join(c, "customer_id", "inner")
             .withColumn("offset", F.col("_year") - F.col("cohort_year"))
             .where((F.col("offset") >= 0) & (F.col("offset") <= max_age))
             .groupBy("cohort_year", "offset").agg(F.countDistinct("customer_id").alias("buyers")))
    df = cells.join(sizes, "cohort_year", "inner")
    return df.select("cohort_year", F.col("offset").cast("int").alias("offset"), "buyers", "cohort_size",
                     (F.col("buyers") * 100.0 / F.col("cohort_size")).alias("retention_pct"))


COHORT_RETENTION_SQL = """
WITH buyer_years AS (SELECT DISTINCT o.customer_id, year(o.order_date) AS y FROM shop_orders o
            WHERE o.order_id IN (SELECT order_id FROM order_items)),
c AS (SELECT customer_id, CAST(year(signup_date) AS INTEGER) AS cohort_year FROM customers WHERE signup_date IS NOT NULL),
sz AS (SELECT cohort_year, count(*) AS cohort_size FROM c GROUP BY 1),
cells AS (SELECT c.cohort_year, CAST(b.y - c.cohort_year AS INTEGER) AS "offset", count(DISTINCT c.customer_id) AS buyers
          FROM buyer_years b JOIN c ON b.customer_id = c.customer_id
          WHERE b.y - c.cohort_year BETWEEN 0 AND 6 GROUP BY 1, 2)
SELECT cells.cohort_year, cells."offset", buyers, cohort_size, buyers * 100.0 / cohort_size AS retention_pct
FROM cells JOIN sz ON cells.cohort_year = sz.cohort_year
"""


def activation_by_channel(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """First-year activation of each sign-up year's customers by acquisition channel.

    A buyer is a customer with an order that has at least one line.
    ``buyers_year0`` bought in the calendar year of sign-up (the cohort's
    offset 0), ``buyers_ever`` bought at any time, and ``mean_days_to_first``
    averages the days from sign-up to the first order over buyers whose first
    order is not before sign-up.  Orders are reduced to one row per customer
    (first date and the set of order years, both partial aggregates) before
    meeting the customers, so a heavy buyer adds one row.
    """
    with_lines = orders.join(items.select("order_id"), "order_id", "left_semi")
    per_customer = with_lines.groupBy("customer_id").agg(
        F.min("order_date").alias("_first"), F.collect_set(F.year("order_date")).alias("_years"))
    c = (customers.where(F.col("signup_date").isNotNull())
         .select("customer_id", "signup_date", F.year("signup_date").alias("cohort_year"),
                 normalize_label("acquisition_channel").alias("acquisition_channel")))
    df = c.join(per_customer, "customer_id", "left")
    gap = F.datediff("_first", "signup_date")
    agg = df.groupBy("cohort_year", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.coalesce(F.array_contains("_years", F.col("cohort_year")), F.lit(False))).alias("buyers_year0"),
        F.count("_first").alias("buyers_ever"),
        F.avg(F.when(gap >= 0, gap)).alias("mean_days_to_first"))
    return agg.select("cohort_year", "acquisition_channel", "customers", "buyers_year0",
                      M.pct("buyers_year0", "customers").alias("activation_pct"), "buyers_ever",
                      M.pct("buyers_ever", "customers").alias("ever_pct"), "mean_days_to_first")


ACTIVATION_BY_CHANNEL_SQL = f"""
WITH b AS (SELECT o.customer_id, min(o.order_date) AS first_date FROM shop_orders o
           WHERE o.order_id IN (SELECT order_id FROM order_items) GROUP BY 1),
y AS (SELECT DISTINCT o.customer_id, year(o.order_date) AS y FROM shop_orders o
      WHERE o.order_id IN (SELECT order_id FROM order_items)),
c AS (SELECT customer_id, signup_date, CAST(year(signup_date) AS INTEGER) AS cohort_year,
             {sql_normalize('acquisition_channel')} AS acquisition_channel
      FROM customers WHERE signup_date IS NOT NULL),
j AS (SELECT c.*, b.first_date,
             EXISTS (SELECT 1 FROM y WHERE y.customer_id = c.customer_id AND y.y = c.cohort_year) AS year0
      FROM c LEFT JOIN b ON c.customer_id = b.customer_id)
SELECT cohort_year, acquisition_channel, count(*) AS customers, count(*) FILTER (WHERE year0) AS buyers_year0,
       count(*) FILTER (WHERE year0) * 100.0 / count(*) AS activation_pct,
       count(first_date) AS buyers_ever, count(first_date) * 100.0 / count(*) AS ever_pct,
       avg(CASE WHEN first_date >= signup_date THEN CAST(first_date - signup_date AS DOUBLE) END)
         AS mean_days_to_first
FROM j GROUP BY 1, 2
"""


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Unweighted mean retention per offset over the cohort cells present."""
    return cohorts.groupBy("offset").agg(F.avg("retention_pct").alias("retention_pct"),
                                         F.count(F.lit(1)).alias("cohorts"))


RETENTION_CURVE_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT "offset", avg(retention_pct) AS retention_pct, count(*) AS cohorts FROM r GROUP BY 1
"""


def cohort_matrix(cohorts: DataFrame, max_age: int = 6) -> DataFrame:
    """One row per cohort year, columns y0..y6 with retention (null where absent)."""
    from shopcast.operators.reshape import pivot_matrix

    offsets = list(range(max_age + 1))
    return pivot_matrix(cohorts, "cohort_year", "offset", "retention_pct", offsets, [f"y{k}" for k in offsets])


COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort_year, """ + ", ".join(
    f'max(CASE WHEN "offset" = {k} THEN retention_pct END) AS y{k}' for k in range(7)) + """
FROM r GROUP BY cohort_year
"""
