"""Delivery-delay bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delay_bucket(delay="delay_days", edges=(2, 5, 10)) -> Column:
    """Right-closed bands: <=2 '0-2 days' (negatives too), <=5 '3-5 days', <=10 '6-10 days', else '10+ days'."""
    d = F.col(delay) if isinstance(delay, str) else delay
    e1, e2, e3 = edges
    return (F.when(d <= e1, F.lit(f"0-{e1} days"))
            .when(d <= e2, F.lit(f"{e1 + 1}-{e2} days"))
            .when(d <= e3, F.lit(f"{e2 + 1}-{e3} days"))
            .when(d.isNotNull(), F.lit(f"{e3}+ days")))
