"""Writing result tables: CSV reports, Parquet tables and the forecast export.

Writers never replace an existing path (a write to a folder that exists
fails), so a job cannot delete data it did not make; give each run a new
output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become ``;``-joined text so that any result can be written as CSV."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.concat_ws(";", F.col(field.name).cast("array<string>")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def report_sink(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = True) -> str:
    """Write a result table with a header and no index.

    Report tables are small aggregates, so they are written as one file by
    default; large tables should pass ``single_file=False`` (or use Parquet).
    """
    out = _csv_ready(df) if fmt == "csv" else df
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.parquet(path)
    return path


def table_sink(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a (possibly large) table as Parquet, optionally partitioned."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def forecast_export(forecast: DataFrame, template: DataFrame, path: str | None = None) -> DataFrame:
    """Shape a forecast to the horizon template and optionally write it as CSV.

    ``template`` has ``position`` and ``date``; ``forecast`` has ``date``,
    ``revenue`` and ``cogs``.  The forecast is left-joined onto the template's
    dates and kept in template order; dates are written in ISO form.
    """
    out = (template.select("position", "date")
           .join(forecast.select("date", "revenue", "cogs"), "date", "left")
           .orderBy("position")
           .select(F.col("date").alias("Date"), F.col("revenue").alias("Revenue"),
                   F.col("cogs").alias("COGS")))
    if path is not None:
        (out.select(F.date_format("Date", "yyyy-MM-dd").alias("Date"), "Revenue", "COGS")
         .coalesce(1).write.mode("errorifexists").option("header", True).csv(path))
    return out
