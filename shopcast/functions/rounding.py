"""Rounding and clipping of forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col, digits: int = 2) -> Column:
    """Round half to even at ``digits`` places on the scaled value (NumPy's rule)."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip_at_zero(col) -> Column:
    """Floor at 0; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clip_round(df, cols, digits: int = 2):
    return df.withColumns({c: round_half_even(clip_at_zero(c), digits) for c in cols})
