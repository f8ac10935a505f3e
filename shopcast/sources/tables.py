"""Declared schemas of the twelve shop tables and their loaders.

Tables are read lazily; Catalyst prunes columns and pushes filters down to the
Parquet scan, so loading a table costs nothing until a query uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "geography": _schema(
        ("zip", T.StringType()), ("city", T.StringType()), ("region", T.StringType()),
        ("district", T.StringType()),
    ),
    "products": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()), ("category", T.StringType()),
        ("segment", T.StringType()), ("size", T.StringType()), ("color", T.StringType()),
        ("price", MONEY), ("cogs", MONEY),
    ),
    "promotions": _schema(
        ("promo_id", T.StringType()), ("promo_name", T.StringType()), ("promo_type", T.StringType()),
        ("discount_value", T.DoubleType()), ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("applicable_category", T.StringType()), ("promo_channel", T.StringType()),
        ("stackable_flag", T.IntegerType()), ("min_order_value", MONEY),
    ),
    "customers": _schema(
        ("customer_id", T.LongType()), ("zip", T.StringType()), ("city", T.StringType()),
        ("signup_date", T.DateType()), ("gender", T.StringType()), ("age_group", T.StringType()),
        ("acquisition_channel", T.StringType()),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()), ("order_date", T.DateType()), ("customer_id", T.LongType()),
        ("zip", T.StringType()), ("order_status", T.StringType()), ("payment_method", T.StringType()),
        ("device_type", T.StringType()), ("order_source", T.StringType()),
    ),
    "order_items": _schema(
        ("order_id", T.LongType()), ("product_id", T.LongType()), ("quantity", T.IntegerType()),
        ("unit_price", MONEY), ("discount_amount", MONEY), ("promo_id", T.StringType()),
        ("promo_id_2", T.StringType()),
    ),
    "payments": _schema(
        ("order_id", T.LongType()), ("payment_method", T.StringType()), ("payment_value", MONEY),
        ("installments", T.IntegerType()),
    ),
    "shipments": _schema(
        ("order_id", T.LongType()), ("ship_date", T.DateType()), ("delivery_date", T.DateType()),
        ("shipping_fee", MONEY),
    ),
    "returns": _schema(
        ("return_id", T.StringType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("return_date", T.DateType()), ("return_reason", T.StringType()),
        ("return_quantity", T.IntegerType()), ("refund_amount", MONEY),
    ),
    "reviews": _schema(
        ("review_id", T.StringType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("customer_id", T.LongType()), ("review_date", T.DateType()), ("rating", T.IntegerType()),
        ("review_title", T.StringType()),
    ),
    "inventory": _schema(
        ("snapshot_date", T.DateType()), ("product_id", T.LongType()), ("stock_on_hand", T.IntegerType()),
        ("units_received", T.IntegerType()), ("units_sold", T.IntegerType()),
        ("stockout_days", T.IntegerType()), ("days_of_supply", T.DoubleType()),
        ("fill_rate", T.DoubleType()), ("stockout_flag", T.IntegerType()),
        ("overstock_flag", T.IntegerType()), ("reorder_flag", T.IntegerType()),
        ("sell_through_rate", T.DoubleType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("segment", T.StringType()), ("year", T.IntegerType()),
        ("month", T.IntegerType()),
    ),
    "web_traffic": _schema(
        ("date", T.DateType()), ("sessions", T.LongType()), ("unique_visitors", T.LongType()),
        ("page_views", T.LongType()), ("bounce_rate", T.DoubleType()),
        ("avg_session_duration_sec", T.DoubleType()), ("traffic_source", T.StringType()),
    ),
}

SHOP_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Label columns that arrive as dirty free text and are normalised before grouping.
LABEL_COLUMNS: dict[str, tuple[str, ...]] = {
    "geography": ("city", "region", "district"),
    "products": ("category", "segment", "size", "color"),
    "promotions": ("promo_type", "applicable_category", "promo_channel"),
    "customers": ("gender", "age_group", "acquisition_channel", "city"),
    "shop_orders": ("order_status", "payment_method", "device_type", "order_source"),
    "payments": ("payment_method",),
    "returns": ("return_reason",),
    "inventory": ("category", "segment"),
    "web_traffic": ("traffic_source",),
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one shop table with its declared schema (Parquet by default, or CSV)."""
    schema = SCHEMAS.get(name)
    if fmt == "csv":
        return csv_scan(spark, table_path(root, name, "csv"), schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name, fmt))


def shop_tables(spark: SparkSession, root: str, names=SHOP_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Lazy catalogue: table name to DataFrame."""
    return {name: read_table(spark, root, name, fmt) for name in names}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             date_cols: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV files with a header; quoted fields may hold commas, line breaks and doubled quotes.

    With a schema its columns are taken by name and typed, and what cannot be
    read becomes null; without one every column is text but for the listed
    ``date_cols``.  Empty fields, ``NA`` and ``NaN`` are null.  Because of the
    line breaks one file is read by one task: give a large table several files.
    """
    df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    fields = schema.fields if schema is not None else [
        T.StructField(c, T.DateType() if c in date_cols else T.StringType()) for c in df.columns]
    columns = []
    for f in fields:
        text = F.when(~F.col(f"`{f.name}`").isin("", "NA", "NaN"), F.col(f"`{f.name}`"))
        if isinstance(f.dataType, T.IntegralType):
            text = F.regexp_replace(text, r"\.0+$", "")  # whole numbers exported as floats
        columns.append(text.try_cast(f.dataType).alias(f.name))
    return df.select(*columns)
