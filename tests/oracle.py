"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from shopcast.sources.tables import SHOP_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*SHOP_TABLES, "sales_export"):
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row) -> str:
    return repr(tuple("~" if x is None else (f"{x:.6g}" if isinstance(x, float) else repr(x)) for x in row))


def rows_of(df_spark) -> tuple[list[str], list[tuple]]:
    rows = df_spark.collect()
    cols = df_spark.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in rows]


def assert_matches(df_spark, sql: str, root: str, rel: float = 1e-9) -> None:
    cols, got = rows_of(df_spark)
    con = duck(root)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w, rel), f"row differs:\n spark {g}\n duck  {w}"
