"""Business metric queries over a folder of shop tables.

Each function takes a SparkSession and the folder holding the tables and
returns the metric as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import campaigns, metrics, views
from shopcast.operators.timeseries import daily_history
from shopcast.sources.tables import read_table, shop_tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return views.sales_lines(read_table(spark, root, "order_items"), read_table(spark, root, "shop_orders"),
                             read_table(spark, root, "products"))


def line_measures(spark: SparkSession, root: str) -> DataFrame:
    return views.line_measures(read_table(spark, root, "order_items"), read_table(spark, root, "products"))


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    return views.product_margin(read_table(spark, root, "products"))


def delay_buckets(spark: SparkSession, root: str) -> DataFrame:
    return views.delay_buckets(read_table(spark, root, "shipments"))


def order_lines_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root, ("order_items", "shop_orders", "products", "customers", "geography"))
    return views.order_lines_enriched(t["order_items"], t["shop_orders"], t["products"], t["customers"],
                                      t["geography"])


def returns_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root, ("returns", "products", "shop_orders", "geography"))
    return views.returns_enriched(t["returns"], t["products"], t["shop_orders"], t["geography"])


def review_experience(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root, ("reviews", "products", "shipments"))
    return views.review_experience(t["reviews"], t["products"], t["shipments"])


def repeat_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return views.repeat_customer_orders(read_table(spark, root, "shop_orders"))


def order_gaps(spark: SparkSession, root: str) -> DataFrame:
    return views.order_gaps(read_table(spark, root, "shop_orders"))


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    return views.normalize_labels(shop_tables(spark, root, ("customers", "shop_orders", "products")))


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    return views.period_labels(read_table(spark, root, "shop_orders"))


def order_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.order_gap_stats(views.order_gaps(read_table(spark, root, "shop_orders")))


def segment_margin(spark: SparkSession, root: str) -> DataFrame:
    return metrics.segment_margin(read_table(spark, root, "products"))


def category_return_reasons(spark: SparkSession, root: str, category: str = "streetwear") -> DataFrame:
    return metrics.category_return_reasons(read_table(spark, root, "returns"), read_table(spark, root, "products"),
                                           category)


def source_bounce(spark: SparkSession, root: str) -> DataFrame:
    return metrics.source_bounce(read_table(spark, root, "web_traffic"))


def promo_usage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.promo_usage(read_table(spark, root, "order_items"))


def orders_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_by_age_group(read_table(spark, root, "customers"), read_table(spark, root, "shop_orders"))


def region_revenue(spark: SparkSession, root: str) -> DataFrame:
    return metrics.region_revenue(_lines(spark, root), read_table(spark, root, "geography"))


def sku_inventory_risk(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sku_inventory_risk(read_table(spark, root, "inventory"), _lines(spark, root))


def region_monthly(spark: SparkSession, root: str) -> DataFrame:
    return metrics.region_monthly(_lines(spark, root), read_table(spark, root, "geography"))


def cancelled_payment_mix(spark: SparkSession, root: str, status: str = "cancelled") -> DataFrame:
    return metrics.cancelled_payment_mix(read_table(spark, root, "shop_orders"), status)


def return_rate_by_size(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root, ("order_items", "returns", "products"))
    return metrics.return_rate_by_size(t["order_items"], t["returns"], t["products"])


def installment_value(spark: SparkSession, root: str) -> DataFrame:
    return metrics.installment_value(read_table(spark, root, "payments"))


def sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sales_monthly(_lines(spark, root))


def category_monthly(spark: SparkSession, root: str) -> DataFrame:
    return metrics.category_monthly(_lines(spark, root))


def category_contribution(spark: SparkSession, root: str) -> DataFrame:
    return metrics.category_contribution(_lines(spark, root))


def channel_device(spark: SparkSession, root: str) -> DataFrame:
    return metrics.channel_device(_lines(spark, root))


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.channel_summary(metrics.channel_device(_lines(spark, root)))


def traffic_quality(spark: SparkSession, root: str) -> DataFrame:
    return metrics.traffic_quality(read_table(spark, root, "web_traffic"))


def return_rate_by_group(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root, ("order_items", "returns", "products"))
    return metrics.return_rate_by_group(t["order_items"], t["returns"], t["products"])


def shipping_experience(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root, ("reviews", "returns", "shipments"))
    return metrics.shipping_experience(t["reviews"], t["returns"], t["shipments"])


def lost_sales(spark: SparkSession, root: str) -> DataFrame:
    return metrics.lost_sales(read_table(spark, root, "inventory"), metrics.category_monthly(_lines(spark, root)))


def inventory_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.inventory_category_summary(lost_sales(spark, root))


def inventory_segment_monthly(spark: SparkSession, root: str) -> DataFrame:
    return metrics.inventory_segment_monthly(read_table(spark, root, "inventory"))


def portfolio_quadrants(spark: SparkSession, root: str) -> DataFrame:
    return metrics.portfolio_quadrants(read_table(spark, root, "order_items"), read_table(spark, root, "products"))


def top_k_per_group(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return metrics.top_k_per_group(portfolio_quadrants(spark, root), k)


def peak_trough(spark: SparkSession, root: str) -> DataFrame:
    return metrics.peak_trough(metrics.sales_monthly(_lines(spark, root)))


def top_k_share(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return metrics.top_k_share(metrics.category_contribution(_lines(spark, root)), k)


def top_return_groups(spark: SparkSession, root: str, k: int = 12, min_lines: int = 1000) -> DataFrame:
    t = shop_tables(spark, root, ("order_items", "returns", "products"))
    return metrics.top_return_groups(t["order_items"], t["returns"], t["products"], k, min_lines)


def return_reason_share(spark: SparkSession, root: str) -> DataFrame:
    return metrics.return_reason_share(read_table(spark, root, "returns"))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily_history(_lines(spark, root))


def business_metrics_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the enriched line, return and review views once and write the metric tables behind the charts.

    The three views are written as tables under ``output/views`` and every
    metric reads them back, so the joins run once however many metrics use
    them.  Returns one row per written table with its row count.
    """
    from pyspark.sql import functions as F

    from shopcast.operators import seasonality, timeseries
    from shopcast.session import run_concurrently, scratch_path
    from shopcast.sources.sinks import report_sink, table_sink

    out = output or scratch_path(spark, "business_metrics")
    t = shop_tables(spark, root)
    view_frames = {
        "lines": views.sales_lines(t["order_items"], t["shop_orders"], t["products"]),
        "returns": views.returns_enriched(t["returns"], t["products"], t["shop_orders"], t["geography"]),
        "reviews": views.review_experience(t["reviews"], t["products"], t["shipments"]),
    }
    # Independent writes run as concurrent Spark jobs.
    run_concurrently({n: (lambda n=n, df=df: table_sink(df, f"{out}/views/{n}")) for n, df in view_frames.items()})
    lines = spark.read.parquet(f"{out}/views/lines")
    cat_monthly = metrics.category_monthly(lines)
    lost = metrics.lost_sales(t["inventory"], cat_monthly)
    days = timeseries.observed_days(lines)
    tables = {
        "sales_monthly": metrics.sales_monthly(lines),
        "category_monthly": cat_monthly,
        "category_contribution": metrics.category_contribution(lines),
        "channel_device": metrics.channel_device(lines),
        "channel_summary": metrics.channel_summary(metrics.channel_device(lines)),
        "region_revenue": metrics.region_revenue(lines, t["geography"]),
        "traffic_quality": metrics.traffic_quality(t["web_traffic"]),
        "return_rate_by_group": metrics.return_rate_by_group(t["order_items"], t["returns"], t["products"]),
        "return_reason_share": metrics.return_reason_share(t["returns"]),
        "top_return_groups": metrics.top_return_groups(t["order_items"], t["returns"], t["products"]),
        "shipping_experience": metrics.shipping_experience(t["reviews"], t["returns"], t["shipments"]),
        "lost_sales": lost,
        "inventory_category_summary": metrics.inventory_category_summary(lost),
        "inventory_segment_monthly": metrics.inventory_segment_monthly(t["inventory"]),
        "seasonality_profile": seasonality.seasonality_profile(days),
        "seasonal_index": seasonality.seasonal_index(days),
        "month_year_share": seasonality.month_year_share(timeseries.daily_totals_exact(lines)),
        "portfolio_quadrants": metrics.portfolio_quadrants(t["order_items"], t["products"]),
        "peak_trough": metrics.peak_trough(metrics.sales_monthly(lines)),
    }
    paths = run_concurrently({n: (lambda n=n, df=df: report_sink(df, f"{out}/metrics/{n}"))
                              for n, df in tables.items()})
    parts = []
    for name in tables:
        path = paths[name]
        back = spark.read.option("header", True).csv(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"))
    for name in ("lines", "returns", "reviews"):
        v = spark.read.parquet(f"{out}/views/{name}")
        parts.append(v.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"view_{name}").alias("table"), F.lit(f"{out}/views/{name}").alias("path"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def sku_sell_through_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Check inventory snapshots against sales, per product and month."""
    t = shop_tables(spark, root, ("inventory", "order_items", "shop_orders"))
    return metrics.sku_sell_through_monthly(t["inventory"], t["order_items"], t["shop_orders"])


def promo_campaign_results(spark: SparkSession, root: str) -> DataFrame:
    """What each campaign sold and gave away, and how often its code was used outside its dates or category."""
    t = shop_tables(spark, root, ("promotions", "order_items", "shop_orders", "products"))
    return campaigns.promo_campaign_results(t["promotions"], t["order_items"], t["shop_orders"], t["products"])


def traffic_lead_profile(spark: SparkSession, root: str) -> DataFrame:
    """How well a day's web sessions announce revenue up to four weeks later."""
    t = shop_tables(spark, root, ("web_traffic", "order_items", "shop_orders"))
    return campaigns.traffic_lead_profile(t["web_traffic"], t["order_items"], t["shop_orders"])
