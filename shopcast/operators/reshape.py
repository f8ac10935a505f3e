"""Generic row filters and wide reshaping used at the edge of reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, equals: dict | None = None, isin: dict | None = None, not_null=(),
                between: dict | None = None, select=None, rename: dict | None = None) -> DataFrame:
    """The predicate forms reports use: equality, membership, non-null and inclusive ranges.

    Predicates are plain column expressions, so Catalyst pushes them down to the
    Parquet scan; ``select`` and ``rename`` prune and name the output columns.
    """
    conds = []
    conds += [F.col(c) == F.lit(v) for c, v in (equals or {}).items()]
    conds += [F.col(c).isin(list(v)) for c, v in (isin or {}).items()]
    conds += [F.col(c).isNotNull() for c in not_null]
    conds += [F.col(c).between(lo, hi) for c, (lo, hi) in (between or {}).items()]
    out = df.where(reduce(lambda a, b: a & b, conds)) if conds else df
    if select is not None:
        out = out.select(*select)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def pivot_matrix(df: DataFrame, row: str, column: str, value: str, columns, names=None) -> DataFrame:
    """Wide form: one row per ``row`` value and one column per listed ``column`` value (null where absent).

    The column values are given explicitly, so Spark does not scan for them.
    """
    names = list(names) if names is not None else [str(c) for c in columns]
    wide = df.groupBy(row).pivot(column, list(columns)).agg(F.first(value))
    return wide.select(row, *[F.col(str(c)).alias(n) for c, n in zip(columns, names)])
