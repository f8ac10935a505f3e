"""Customer queries: RFM segmentation, RFM summary and sign-up cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import customers
from shopcast.operators.views import sales_lines
from shopcast.session import deal, scratch_path
from shopcast.sources.sinks import table_sink
from shopcast.sources.tables import read_table, shop_tables


def rfm_segments(spark: SparkSession, root: str, as_of=customers.AS_OF) -> DataFrame:
    items, orders = deal("order_id", read_table(spark, root, "order_items"), read_table(spark, root, "shop_orders"))
    base = customers.rfm_base(sales_lines(items, orders, read_table(spark, root, "products")), as_of)
    return customers.rfm_segments(customers.rfm_scores(base))


def rfm_segmentation_job(spark: SparkSession, root: str, output: str | None = None,
                         as_of=customers.AS_OF) -> DataFrame:
    """Score every buyer, assign the RFM segment and write the segment table (to the shared checkpoint folder by default)."""
    output = output or scratch_path(spark, "rfm-segments")
    table_sink(rfm_segments(spark, root, as_of), output)
    return spark.read.parquet(output)


def rfm_summary(spark: SparkSession, root: str, as_of=customers.AS_OF) -> DataFrame:
    return customers.rfm_summary(rfm_segments(spark, root, as_of))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root, ("order_items", "shop_orders", "customers"))
    return customers.cohort_retention(t["order_items"], t["shop_orders"], t["customers"])


def activation_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root, ("order_items", "shop_orders", "customers"))
    return customers.activation_by_channel(t["order_items"], t["shop_orders"], t["customers"])


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    return customers.retention_curve(cohort_retention(spark, root))


def cohort_matrix(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_matrix(cohort_retention(spark, root))
